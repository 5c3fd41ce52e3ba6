"""Column-expression helpers shared by the operators (all JVM-side built-ins,
except the Unicode word normaliser, which is an Arrow-batched pandas UDF)."""
