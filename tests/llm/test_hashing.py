"""Hashes of words and strings, and the tables they are computed with."""

import numpy as np

from churnwise.llm import hashing


def test_tables_for_texts_of_many_sizes_are_computed_once():
    sizes = [30, 100, 1000, 3000, 5000, 10_000, 50_000]
    tables = [hashing._powers(n) for n in sizes]
    assert all(hashing._powers(n) is table for n, table in zip(sizes, tables))


def test_a_word_has_the_same_hash_wherever_it_stands():
    text = "añb c " * 2000 + "añb"
    hashes = hashing.words(text.encode())[2]
    assert len(hashes) == 4001 and len(np.unique(hashes[::2])) == len(np.unique(hashes[1::2])) == 1


def test_distinct_hashes_are_those_of_unique():
    for hashes in np.array([], np.uint64), np.array([7, 1, 7, 2**64 - 1, 1], np.uint64):
        assert hashing.distinct(hashes).tolist() == np.unique(hashes).tolist()
