"""Token counts, token files and packing against the tokenizers library and exact round trips."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer, models

from churnwise.llm.elias_fano import EliasFano
from churnwise.llm.packing import SumOfSquaresPacker, pack_documents, pack_stream
from churnwise.llm.token_counts import SPACE, UnigramCounter, count_tokens, read_pieces
from churnwise.llm.token_files import read_token_files, write_token_files
from churnwise.llm.tokens import TokenEncoder, default_tokenizer, encoder

# Texts made up for the tests.
TEXTS = ["", " ", "a", "The cat's hat, isn't it?", "two  spaces", "  lead and trail  ", "line\n\n  next \n end",
         "12.5% of 1,000 or ½²", "Ünïcödé çà et là – straße", "日本語 テキスト 🙂🙂", "x" * 5000, "tab\tand more",
         "<|endoftext|> a <|endoftext|>", "don't... 's. ab's 'tis", "word " * 700, "▁ odd ▁▁"]


def _reference(text, end):
    t = Tokenizer.from_file(default_tokenizer())
    return t.encode(text or "", add_special_tokens=False).ids + [end]


def _docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, text string, ids string, n_tokens string").repartition(3)


def test_word_by_word_encoding_is_the_tokenizers():
    rng = random.Random(5)
    own, t = encoder(default_tokenizer()), Tokenizer.from_file(default_tokenizer())
    mixed = ["".join(rng.choices("ab'stéß ,.\n\t 1½!  ", k=40)) for _ in range(500)]
    for text in TEXTS + mixed:
        assert np.frombuffer(own.encode(text), "<u4").tolist() == t.encode(text, add_special_tokens=False).ids


def test_unigram_counts_are_the_tokenizers():
    import os
    pieces = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rng = random.Random(6)
    small = {SPACE: -2.0, "a": -1.0, "b": -1.0, "ab": -2.0, "ba": -2.0, SPACE + "a": -3.0, "aba": -3.0, SPACE * 2: -2.5}
    crossing = small | {"a" + SPACE + "b": -1.5}
    letters = ["".join(rng.choices("abé  ", k=12)) for _ in range(300)]
    for vocabulary, texts in ((pieces, TEXTS), (small, letters), (crossing, letters)):
        table = [("<unk>", 0.0)] + [(f"<0x{i:02X}>", -100.0) for i in range(256)] + list(vocabulary.items())
        # The byte tokens must not lower the score of unknown characters.
        lowest = min(vocabulary.values())
        table = [(p, lowest if p.startswith("<") else s) for p, s in table]
        t, own = Tokenizer(models.Unigram(table, 0, True)), UnigramCounter(vocabulary)
        for text in texts:
            if "<" not in text:
                expected = t.encode(SPACE + text.replace(" ", SPACE)).ids if text else []
                assert own.count(text)[0] == len(expected), text


def test_texts_without_spaces_are_not_remembered():
    own, counter = TokenEncoder(default_tokenizer()), UnigramCounter({"a": -1.0, "b": -1.0, SPACE: -2.0})
    for i in range(20):
        text = "short " + "ab" * (500 + i)
        own.encode(text)
        counter.count(text)
    assert max(map(len, [*own._words, *own._tails, *counter._words])) <= 64 and "short" in counter._words


def test_counts_cover_odd_rows(spark):
    docs = _docs(spark, [(1, None, "x", "y"), (1, "a b", None, None), (None, "a b", None, None), (2, "", None, None)])
    rows = sorted((r.doc_id or 0, r.n_tokens) for r in count_tokens(docs).collect())
    assert [n for _, n in rows] == [2, 0, 2, 0] or rows == [(0, 2), (1, 0), (1, 2), (2, 0)]
    assert count_tokens(docs.limit(0)).count() == 0


@pytest.mark.parametrize("values", [[], [0], [7, 7, 7], [-5, 0, 3, 1 << 40], sorted(random.Random(1).choices(range(10**6), k=5000))])
def test_elias_fano_returns_what_it_was_given(values):
    ef = EliasFano.from_bytes(EliasFano.encode(np.array(values, np.int64)).to_bytes())
    assert ef.select(0, len(values)).tolist() == values
    for a in range(0, len(values), 997):
        assert ef.select(a, a + 1).tolist() == values[a: a + 1]


def test_token_files_round_trip(spark, tmp_path):
    rows = [(i * 3 - 5, t, "own ids", None) for i, t in enumerate(TEXTS)] + [(None, "no id", "", ""), (-5, None, "", "")]
    folder = f"file://{tmp_path}/files"
    write_token_files(_docs(spark, rows), folder, 2)
    got = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.start)
    wanted = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    assert [r.doc_id for r in got] == [r[0] for r in wanted]
    start = 0
    for r, (_, text, *_) in zip(got, wanted):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert (ids, r.start, r.n_tokens) == (_reference(text, 2), start, len(ids))
        start += len(ids)
    write_token_files(_docs(spark, rows).limit(0), f"{folder}-none", 2)
    assert read_token_files(spark, f"{folder}-none").count() == 0


def test_packing_places_every_id_once_with_little_padding():
    rng = random.Random(2)
    docs = [(i, np.arange(rng.choice([1, 5, 40, 300, 900, 5000]) + i % 7, dtype="<u4").tobytes()) for i in range(800)]
    pieces, fill = defaultdict(list), defaultdict(list)
    for key, start, length, ids, total, window, offset in pack_stream(iter(docs), 128, 10):
        pieces[key].append((start, ids))
        fill[window].append((offset, length))
        assert len(ids) == 4 * length
    assert {k: b"".join(ids for _, ids in sorted(v)) for k, v in pieces.items()} == dict(docs)
    for parts in fill.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 128
    assert sum(sum(n for _, n in parts) < 128 for parts in fill.values()) <= 1


def test_packed_documents_hold_the_tokenizers_ids(spark):
    docs = _docs(spark, [(i, t, "own ids", None) for i, t in enumerate(TEXTS)] + [(99, None, "", "")])
    got = defaultdict(list)
    for r in pack_documents(docs, 64, 0).collect():
        got[r.doc_id].append((r.start, r.ids))
    for i, text in [*enumerate(TEXTS), (99, None)]:
        ids = np.array(_reference(text, 0), "<u4").tobytes()
        assert zlib.crc32(b"".join(x for _, x in sorted(got[i]))) == zlib.crc32(ids)
    assert pack_documents(docs.limit(0)).count() == 0


def test_every_item_leaves_the_smallest_sum_of_squares():
    rng, packer = random.Random(12), SumOfSquaresPacker(16)
    for _ in range(3000):
        r, before = rng.randrange(1, 17), packer.levels.copy()

        def squares(level):
            after = before.copy()
            after[level] -= level > 0
            after[(level + r) % 16] += level + r < 16
            return int((after ** 2).sum())

        possible = [squares(level) for level in range(17 - r) if level == 0 or before[level]]
        _, level = packer.place(r)
        assert int((packer.levels ** 2).sum()) == squares(level) == min(possible)
