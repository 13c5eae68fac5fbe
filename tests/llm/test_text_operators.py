"""Text preparation on small rows, against plain Python or the tokenizer libraries."""

import os
import random
import zlib
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from farebox.llm import exact_dedup, jaccard, line_dedup, mixing, pieces, quality, token_counts, token_files
from farebox.llm.byte_tokens import CachedTokenizer
from farebox.llm.range_coder import BLOCK, LAST_ID, decode_blocks, encode_blocks
from farebox.session import folder_uri

SCHEMA = "doc_id long, text string, source string, `row` string, `key` int, taken int, component int, size int, clean int, repetition int"


def words(count: int, seed: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abdeghilmnorstu", k=pick.randint(2, 9))) for _ in range(count))


BASE = words(200, 1)
#: Made up for these tests: nulls, empty and very long texts, copies, near copies, repeated rows, odd characters.
TEXTS = [
    (1, BASE, "a"), (2, BASE.replace(" ", "\n"), "b"), (3, BASE + " end", None), (4, BASE + "  ", "a"), (4, BASE + "  ", "a"),
    (5, None, "a"), (6, "", "b"), (7, " \t\n", "b"), (None, "short text", "c"), (8, "short text", None),
    (9, "x" * 70_000, "c"), (10, "①▁ <s> é 中文 <|endoftext|> '\x00", "c"), (11, words(3000, 2), "b"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, s, "x", 1, 2, 3, 4, 5, 6) for i, t, s in TEXTS], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(docs, none):
    found = exact_dedup.find_copies(docs).collect()
    normal = {i: (t or "").translate(dict.fromkeys(map(ord, " \t\n\v\f\r"))) for i, t, _ in TEXTS}
    assert all(row.text_sha256 == sha256(normal[row.doc_id].encode()).hexdigest() for row in found)
    by_id = {row.doc_id: row for row in found}
    assert [by_id[i].keep_id for i in (1, 2, 3, 4, 5, 6, 7)] == [4, 4, 3, 4, 7, 7, 7]
    assert by_id[8].keep_id == by_id[None].keep_id == 8
    assert by_id[1].group_size == 4 and sum(row.kept for row in found) == len(set(normal.values()))
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [3, 4, 7, 8, 9, 10, 11]
    assert exact_dedup.find_copies(none).count() == 0


def test_chunks_follow_the_content():
    content = words(20_000, 3).encode()
    ends = exact_dedup.chunk_ends(content)
    moved = exact_dedup.chunk_ends(b"something in front" + content)
    assert ends[-1] == len(content) and len({e + 18 for e in ends} & set(moved)) > len(ends) / 2


def test_similar_documents(docs, none):
    found = {row.doc_id: row for row in jaccard.join_similar(docs).collect()}
    assert {found[i].component_id for i in (1, 2, 3, 4)} == {1}
    assert found[1].n_links == 4 and found[8].component_id == found[None].component_id == 8
    assert all(found[i].component_id == i and found[i].n_links == 0 for i in (5, 6, 7, 9, 10, 11))
    assert jaccard.join_similar(none).count() == 0


def test_similar_documents_match_brute_force(spark):
    texts = []
    for family in range(12):
        base = words(120, family).split()
        for copy in range(12):
            pick = random.Random(family * 100 + copy)
            changed = [f"w{pick.random()}" if pick.random() < 0.006 * copy else word for word in base]
            texts.append(" ".join(changed))
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in (text.split() for text in texts)]
    links = [sum(len(a & b) >= 0.8 * len(a | b) for b in sets) - 1 for a in sets]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: row.n_links for row in jaccard.join_similar(rows).collect()}
    assert [found[i] for i in range(len(texts))] == links


def test_a_large_family_does_not_end_the_search_for_pairs_near_the_threshold(spark):
    def changed(text, at):
        return " ".join("changed" if i == at else word for i, word in enumerate(text.split()))

    pairs = [words(50, 1000 + i) for i in range(2000)]  # one word in 50 differs: a similarity of 41 / 51
    texts = pairs + [changed(text, 25) for text in pairs] + [changed(BASE, i % 200) + f" {i}" for i in range(600)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: row.n_links for row in jaccard.join_similar(rows).collect()}
    assert sum(found[i] == 1 for i in range(2000)) >= 0.999 * 2000


def test_pieces_and_counts_match_the_library(docs, none):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    texts = {t or "" for _, t, _ in TEXTS}
    expected = sorted(library.encode(list(texts), add_bos=True, add_eos=True))
    coded = pieces.encode_and_decode(docs).collect()
    assert sorted({tuple(np.frombuffer(row.piece_ids, "<u4").tolist()) for row in coded}) == [tuple(x) for x in expected]
    assert {row.decoded for row in coded} == {library.decode(ids) for ids in expected}
    counted = token_counts.count_tokens(docs).collect()
    assert {(row.n_bytes, row.n_tokens) for row in counted} == {(len(t.encode()), len(library.encode(t))) for t in texts}
    assert len(counted) == len(coded) == len(TEXTS)
    assert pieces.encode_and_decode(none).count() == token_counts.count_tokens(none).count() == 0


def test_token_files_match_the_library(docs, none, tmp_path):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = token_files.read_documents(token_files.write_tokens(docs, folder_uri(str(tmp_path)))).collect()
    found.sort(key=lambda row: row.start)
    assert [row.doc_id for row in found] == sorted((i for i, _, _ in TEXTS), key=lambda i: (i is not None, i))
    texts = {i: t or "" for i, t, _ in TEXTS}
    start = 0
    for row in found:
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids + [2]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)
    assert token_files.read_documents(token_files.write_tokens(none, folder_uri(str(tmp_path)))).count() == 0


def test_bytes_of_odd_texts_match_the_library():
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as file:
        definition = file.read()
    #: Made up: apostrophes, white space and letters of many kinds, and the text of an added token.
    parts = ["'", "'s", "'re", "'LL", "'d", "r", "e", "Bä", "中", "１7", " ", "  ", "\n", "\t", "\u00a0", "\u0085", "\x1c", "!", "😀", "²", "<|endoftext|>"]
    pick = random.Random(5)
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 12))) for _ in range(5000)] + ["", "long" * 30_000]
    expected = Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)
    encoder = CachedTokenizer(definition, most=1000)
    found = [ids for at in range(0, len(texts), 500) for ids in encoder.encode(texts[at : at + 500])]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [one.ids for one in expected]
    assert encoder.encode([]) == [] and encoder.encode(["", ""]) == [b"", b""]


def test_files_of_several_groups_of_blocks(tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "TOGETHER", 2)
    draw = np.random.default_rng(2)
    docs = [(i, draw.integers(0, 50_000, size).astype("<u4")) for i, size in enumerate([5, 0, 3 * BLOCK, 2 * BLOCK - 5, 1, 4 * BLOCK])]
    written = token_files._write_file(folder_uri(str(tmp_path)), ((i, ids.tobytes()) for i, ids in docs))
    found = list(token_files.read_file(written["path"]))
    assert [i for i, _ in found] == [i for i, _ in docs] and all((a == b).all() for (_, a), (_, b) in zip(found, docs))


def test_range_coder_round_trip():
    draw = np.random.default_rng(1)
    for ids in (np.zeros(0, int), np.array([LAST_ID]), draw.integers(0, LAST_ID + 1, 2 * BLOCK + 7), np.full(BLOCK, 3)):
        assert (decode_blocks(encode_blocks(ids)) == ids).all()
    size, crc, code = encode_blocks(np.arange(500))[0]
    with pytest.raises(ValueError):
        decode_blocks([(size, zlib.crc32(b"other"), code)])


def filled(sizes, weights, epochs=3.0):
    """Targets by clamping one source after the other, the one that is full first in front."""
    targets, left, free = {}, float(sum(sizes)), sum(weights[i % len(weights)] for i in range(len(sizes)))
    for i in sorted(range(len(sizes)), key=lambda i: sizes[i] / weights[i % len(weights)]):
        weight = weights[i % len(weights)]
        targets[i] = min(epochs * sizes[i], left * weight / free)
        left, free = left - targets[i], free - weight
    return [targets[i] for i in range(len(sizes))]


def test_water_filling(spark):
    pick = random.Random(3)
    many = [int(pick.paretovariate(0.6)) for _ in range(3000)]
    for sizes, weights in ([10, 10, 80], [1]), ([0, 5], [1, 2]), ([0, 0], [1]), ([7], [2]), (many, [1, 2, 3]), ([], [1]):
        # The last source has no name and comes after the others; the rows are in no order.
        rows = [(f"s{i:05}" if i < len(sizes) - 1 else None, size) for i, size in enumerate(sizes)]
        pick.shuffle(rows)
        found = mixing.fill_targets(spark.createDataFrame(rows, "mix_source string, source_size long"), weights).collect()
        found = sorted(found, key=lambda row: (row.mix_source is None, row.mix_source))
        assert [row.target for row in found] == pytest.approx(filled(sizes, weights))


def test_mixed_documents_keep_columns_of_any_name(docs):
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert {(row.taken, row["size"], row.component) for row in mixed.collect()} == {(2, 4, 3)}


def test_mix(docs, none):
    mixed = mixing.mix_sources(docs)
    rows = mixed.collect()
    assert len(rows) == len(TEXTS) and rows == mixing.mix_sources(docs).collect()
    for source in "a", "b", "c", None:
        own = [row for row in rows if row.source == source]
        assert abs(sum(row.taken for row in own) - own[0].target) <= len(own)
        assert all(row.taken <= 3 * row["size"] for row in own)
    repeated = mixing.repeat_documents(mixed)
    assert repeated.columns == [name for name in docs.columns if name not in ("taken", "size")]
    assert {row.repetition for row in repeated.collect()} == {6}
    written = repeated.agg(F.sum(F.regexp_count("text", F.lit(mixing.WORD)))).first()[0]
    assert written == sum(row.taken for row in rows)
    assert mixing.mix_sources(none).count() == 0


def test_the_corpus_mix_cuts_no_document(spark):
    texts = {i: words(20 + i % 30, i) for i in range(6000)}
    rows = [(i, text, "large" if i % 20 else "small") for i, text in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = corpus_pipeline.mix(spark, docs, "").collect()
    assert all(row.text == texts[row.doc_id] for row in mixed)
    size = {name: sum(len(text.split()) for _, text, source in rows if source == name) for name in ("large", "small")}
    targets = dict(zip(size, filled(list(size.values()), [1.0, 2.0])))
    assert targets["large"] < size["large"]
    for name, target in targets.items():
        assert 0 <= target - sum(len(row.text.split()) for row in mixed if row.source == name) < 50


def test_shared_lines(spark, docs, none):
    rows = [(i, f"own {i}\n shared \n\nfew", f"site{i % 12}") for i in range(24)] + [(99, None, None), (100, "shared", None)]
    rows = [(i, text.replace("few", "few" if i < 3 else "") if text else text, site) for i, text, site in rows]
    sites = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {row.doc_id: row for row in line_dedup.remove_shared_lines(sites).collect()}
    assert found[1].text == "own 1\n\nfew" and (found[1].n_lines, found[1].n_removed) == (4, 1)
    assert found[5].text == "own 5\n\n" and found[99].text is None and found[100].text == ""
    assert line_dedup.remove_shared_lines(none).count() == 0
    odd = line_dedup.remove_shared_lines(docs)
    assert odd.columns == [*docs.columns, "n_lines", "n_removed"]
    assert {(row.text, row.clean) for row in odd.collect()} == {(text, 5) for _, text, _ in TEXTS}


def test_quality_on_held_out_texts(spark, docs, none):
    texts = [(i, words(60, i) if i % 3 else "!! ".join(words(60, i).upper().split()), int(i % 3 > 0)) for i in range(600)]
    rows = spark.createDataFrame(texts, "doc_id long, text string, good int")
    labels = rows.where("doc_id < 400").select("doc_id", F.col("good").alias("quality"))
    model = quality.fit_quality(rows, labels)
    scored = quality.score_quality(rows.where("doc_id >= 400"), model).collect()
    assert np.mean([(row.score >= 0.5) == bool(row.good) for row in scored]) > 0.97
    odd = quality.score_quality(docs, model)
    assert odd.columns == [*docs.columns, "score"] and all(0 <= row.score <= 1 for row in odd.collect())
    assert quality.score_quality(none, quality.fit_quality(none, labels.limit(0))).count() == 0
