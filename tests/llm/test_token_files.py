"""Token files: an exact round trip against the tokenizers library, and the coding of single ranks."""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

from made_up import documents
from quarry.llm.token_files import pack_ranks, read_token_files, unpack_ranks, write_token_files

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ranks_of_all_sizes():
    ranks = np.array([0, 1, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 10], dtype=np.uint32)
    for n in range(len(ranks) + 1):
        control, data = (np.frombuffer(b, dtype=np.uint8) for b in pack_ranks(ranks[:n]))
        assert unpack_ranks(control, data, n).tolist() == ranks[:n].tolist()
    assert len(pack_ranks(ranks[:4])[0]) == 1 and len(pack_ranks(ranks[:4])[1]) == 5


def test_round_trip(spark, scratch):
    docs = documents(spark)
    odd = spark.createDataFrame([(None, "No id"), (None, None), (7, "twice"), (-5, "\n<|endoftext|> é 大")], "doc_id long, text string")
    docs = docs.unionByName(odd, allowMissingColumns=True)
    write_token_files(docs, PATH, f"{scratch}/files", tokens_per_file=20_000)
    assert len(spark.read.format("binaryFile").load(f"{scratch}/files/tokens").select("path").collect()) > 2
    got = sorted(read_token_files(spark, f"{scratch}/files").collect(), key=lambda r: r.start)
    encoder = Tokenizer.from_file(PATH)
    want = [(r.doc_id, (*encoder.encode(r.text or "", add_special_tokens=False).ids, 2)) for r in docs.collect()]
    found = [(r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in got]
    assert sorted(found, key=repr) == sorted(want, key=repr)
    ids = [d for d, _ in found]
    assert ids == sorted(ids, key=lambda d: (d is not None, d or 0))
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got]).tolist()[:-1]]
    assert all(r.n_tokens == len(t) for r, (_, t) in zip(got, found, strict=True))


def test_no_documents(spark, scratch):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), PATH, f"{scratch}/files")
    assert read_token_files(spark, f"{scratch}/files").collect() == []
