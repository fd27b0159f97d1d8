"""LLM training data preparation: filtering, deduplication, mixing and tokenization.

Operators select only the columns they need, so extra input columns never collide with their
output. Null text is treated as empty, and invalid UTF-8 bytes are compared, scored and encoded as
U+FFFD. Empty input produces an empty result with the usual schema.

Intermediate tables are written to shared storage (`spark.checkpoint.dir`), so losing an executor
only requires rerunning its in-flight tasks.
"""
