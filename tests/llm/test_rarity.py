"""Bit tables of tokens."""

import numpy as np

from tablelab.llm.rarity import bit_table, in_table, table_bits
from tablelab.llm.words import mix


def test_bit_tables_grow_with_the_tokens(spark):
    tokens = mix(np.arange(1, 40001, dtype=np.uint64))
    entered, others = tokens[:20000], tokens[20000:]
    df = spark.createDataFrame([(int(t),) for t in entered.view(np.int64)], "token long")
    small, large = bit_table(df, 16), bit_table(df, 24)
    assert in_table(small, entered).all() and in_table(large, entered).all()
    assert in_table(small, others).mean() > 0.2 and in_table(large, others).mean() < 0.01
    assert table_bits(10 ** 6) == 26 and table_bits(10 ** 9) == 29 and table_bits(10 ** 12) == 30
