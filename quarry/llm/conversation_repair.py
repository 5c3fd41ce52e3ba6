"""Repair the turn structure of conversations at the least cost.

A trained model expects an optional system turn and then pairs of a user and an assistant turn. Every turn is reduced
to one letter for its role and fault, so a conversation becomes a short signature. Signatures that end alike share their
nodes: they are dealt by what they end in and read in that order, and each node stores, for every state of the grammar,
the least cost of what follows and the first edit on the way. A conversation then only reads its edits off the nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: What edits cost; a turn that stays although it breaks off adds TRUNCATED.
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Grammar states: nothing yet, after a system turn, after a user turn, after an assistant turn. The first and last may end.
WANTED = ("user", "user", "assistant", "user")
AFTER = (2, 2, 3, 2)
WHITE_SPACE = " \t\n\x0b\f\r"

COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal"]

#: Of a node: for each state the least cost, the first edit and the state after it.
Node = list[tuple[int, str, int]]
END: Node = [(0, "", 0), (2 * INSERT, "I", 2), (INSERT, "I", 3), (0, "", 3)]


def _after_keeping(state: int, initial: str) -> int | None:
    """The state once a turn with this role initial follows, or None if it may not."""
    if initial == WANTED[state][0]:
        return AFTER[state]
    return 1 if state == 0 and initial == "s" else None


def _node(letter: str, rest: Node) -> Node:
    """The node of a turn before ``rest``; of equally cheap edits the first by letter counts."""
    found = []
    for state in range(4):
        edits = [(DELETE + rest[state][0], "D", state)]
        if letter != "x":
            stays = TRUNCATED if letter.isupper() else 0
            edits.append((REROLE + stays + rest[AFTER[state]][0], "R", AFTER[state]))
            kept = _after_keeping(state, letter.lower())
            if kept is not None:
                edits.append((stays + rest[kept][0], "K", kept))
        found.append(min(edits))
    for _ in range(3):  # an inserted turn may make room for another one
        found = [min(found[q], (INSERT + found[AFTER[q]][0], "I", AFTER[q])) for q in range(4)]
    return found


def _cheapest_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds ``cost`` and ``audit``. Rows come in the order of their reversed signatures, so every distinct ending has one node."""
    nodes, before = [END], ""
    for batch in batches:
        costs, audits = [], []
        for letters in batch.column("backwards").to_pylist():
            shared, most = 0, min(len(before), len(letters))
            if letters[:most] == before[:most]:
                shared = most
            else:
                while letters[shared] == before[shared]:
                    shared += 1
            del nodes[shared + 1 :]
            for letter in letters[shared:]:
                nodes.append(_node(letter, nodes[-1]))
            before = letters
            at, state, audit = len(letters), 0, []
            while edit := nodes[at][state][1]:
                audit.append(edit)
                at, state = at - (edit != "I"), nodes[at][state][2]
            costs.append(nodes[-1][0][0])
            audits.append("".join(audit))
        kept = batch.drop_columns(["backwards"])
        yield kept.append_column("cost", pa.array(costs, pa.int64())).append_column("audit", pa.array(audits, pa.string()))


class _Repaired:
    """The digest of one conversation's repaired turns, fed turn by turn."""

    def __init__(self, audit: str) -> None:
        self.audit, self.at, self.state, self.digest, self.begun = audit, 0, 0, hashlib.sha256(), False

    def _put(self, role: str, text: str) -> None:
        self.digest.update(("\n" * self.begun + f"{role}:{text}").encode("utf-8", "surrogatepass"))
        self.begun = True

    def inserted(self) -> None:
        while self.audit[self.at : self.at + 1] == "I":
            self._put(WANTED[self.state], "")
            self.at, self.state = self.at + 1, AFTER[self.state]

    def turn(self, role: str, text: str) -> None:
        self.inserted()
        edit, self.at = self.audit[self.at], self.at + 1
        if edit == "R":
            role = WANTED[self.state]
            self.state = AFTER[self.state]
        elif edit == "K":
            self.state = _after_keeping(self.state, role[:1])
        if edit != "D":
            self._put(role, text)


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come by conversation: first its counts and edits, then its turns. One row for each conversation goes out."""
    plan, repaired = None, None

    def finished(plan: dict, repaired: _Repaired) -> dict:
        repaired.inserted()
        return plan | {"repaired_sha256": repaired.digest.hexdigest()}

    schema = None
    for batch in batches:
        out = []
        if schema is None:
            schema = pa.schema([f for f in batch.schema if f.name not in ("role", "text")] + [pa.field("repaired_sha256", pa.string())])
        roles, texts = batch.column("role").to_pylist(), batch.column("text").to_pylist()
        plans = batch.drop_columns(["role", "text"])
        for k, is_plan in enumerate(batch.column("audit").is_valid().to_pylist()):
            if is_plan:
                if plan:
                    out.append(finished(plan, repaired))
                plan = plans.slice(k, 1).to_pylist()[0]
                repaired = _Repaired(plan["audit"])
            else:
                repaired.turn(roles[k], texts[k])
        yield pa.RecordBatch.from_pylist(out, schema)
    if plan:
        yield pa.RecordBatch.from_pylist([finished(plan, repaired)], schema)


def _is_adjacent(before: Column, role: Column) -> Column:
    return F.concat(before, role).isin("su", "ua", "au")


def signatures(turns: DataFrame) -> DataFrame:
    """``(conv_id, gaps, blank, duplicate, truncated, illegal, backwards)`` for each conversation in ``turns``.

    ``backwards`` has a letter for every turn, the last first: the role's initial (``o`` for other roles), as a capital if
    the turn is truncated, or ``x`` if it is blank or repeats an earlier one. Texts themselves are not shuffled.
    """
    stripped = F.rtrim("text", F.lit(WHITE_SPACE))
    narrow = turns.select(
        "conv_id",
        "turn",
        "role",
        F.md5("text").alias("digest"),
        F.substring("role", 1, 1).alias("initial"),
        (stripped == "").alias("is_blank"),
        (~F.right(stripped, F.lit(1)).isin(".", "!", "?")).alias("is_truncated"),
    ).repartition("conv_id")
    order = [F.col("turn").asc_nulls_first(), "role", "digest"]
    narrow = narrow.withColumn("copy", F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy(order[0])))
    within = Window.partitionBy("conv_id").orderBy(*order, "copy")
    fault = F.when(F.col("is_blank"), "blank").when(F.col("copy") > 1, "duplicate").when(F.col("is_truncated"), "truncated")
    letter = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    placed = narrow.select(
        "conv_id",
        "turn",
        fault.alias("fault"),
        F.when(fault.isin("blank", "duplicate"), "x").when(fault == "truncated", F.upper(letter)).otherwise(letter).alias("letter"),
        F.row_number().over(within).alias("place"),
        (F.col("turn") != F.coalesce(F.lag("turn").over(within), F.col("turn") - 1)).alias("new_turn"),
        (~_is_adjacent(F.lag("initial").over(within), F.col("initial"))).alias("is_illegal"),
    )
    in_order = F.array_sort(F.collect_list(F.struct((-F.col("place")).alias("place"), "letter")))
    return placed.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).cast("long").alias("gaps"),
        *(F.count_if(F.col("fault") == kind).alias(kind) for kind in ("blank", "duplicate", "truncated")),
        F.count_if("is_illegal").alias("illegal"),
        F.array_join(F.transform(in_order, lambda x: x["letter"]), "").alias("backwards"),
    )


def repaired_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each conversation: its faults, the cheapest edits and a digest of its repaired turns.

    ``turns`` has ``conv_id``, ``turn`` (a number), ``role`` and ``text``; other columns are ignored. Turns are taken by
    number, nulls first; those with one number by role and then by a digest of the text. A null role or text counts as
    empty, and rows without ``conv_id`` form one conversation. ``conversations`` may name, in its ``conv_id`` column,
    conversations to report even if they have no turns: with zeros, no edits and the digest of an empty text.

    A repaired conversation has the role initials ``(s?(ua)+)?``. ``audit`` has a letter for each edit in order: K keeps a
    turn, D deletes it, R makes it a user or assistant turn and I inserts an empty one. Blank turns and repeated ones (role
    and text seen earlier in the conversation) are always deleted. ``repaired_sha256`` covers the lines ``role:text``.
    """
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    found = signatures(turns)
    if conversations is not None:
        named = conversations.select(F.col("conv_id").alias("named")).distinct()
        found = named.join(found, F.col("named").eqNullSafe(F.col("conv_id")), "left").select(
            F.col("named").alias("conv_id"), *(F.coalesce(c, F.lit(0)).alias(c) for c in COUNTS), F.coalesce("backwards", F.lit("")).alias("backwards")
        )
    id_type = turns.schema["conv_id"].dataType.simpleString()
    counted = f"conv_id {id_type}, {', '.join(f'{c} long' for c in COUNTS)}, cost long, audit string"
    # The id spreads conversations with equal signatures over several tasks.
    by_ending = found.repartitionByRange("backwards", "conv_id").sortWithinPartitions("backwards")
    plans = by_ending.mapInArrow(_cheapest_edits, counted)
    rows = plans.withColumns({"turn": F.lit(None).cast("long"), "role": F.lit(None).cast("string"), "text": F.lit(None).cast("string")}).unionByName(
        turns, allowMissingColumns=True
    )
    in_order = ["conv_id", F.col("audit").isNull(), F.col("turn").asc_nulls_first(), "role", F.md5("text")]
    columns = ["conv_id", *COUNTS, "cost", "audit", "role", "text"]
    return rows.repartition("conv_id").sortWithinPartitions(*in_order).select(columns).mapInArrow(_apply, f"{counted}, repaired_sha256 string")
