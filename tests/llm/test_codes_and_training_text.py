"""Vector codes, learned quality, fill-in-middle and merged runs against plain versions. All texts are made up."""

import hashlib
import os
import random
import re

import numpy as np
import pytest

from listing_forecast.llm import fill_in_middle, quality_classifier, suffix_runs, vector_codes

ODD = [None, "", " \n\t ", "word", "a b c ", "  lead", "é́ ΑΣ. İ\n", "x" * 70_000, "y z\x0b" * 20_000,
       "has <P> inside", "< <S <M", "tail <", "S> P> M>"]
SCHEMA = "doc_id long, text string, cut string, form int, label int"
TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def table(spark, texts):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(k, t, "cut", 1, None) for k, t in enumerate(texts)], SCHEMA)


def rearranged(doc_id, text):
    """One document's row, straight from the definition."""
    text = text or ""
    tokens = TOKEN.findall(text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(tokens), "plain", None, None, text
    a, b = sorted((h[0] % (len(tokens) + 1), h[1] % (len(tokens) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (tokens[:a], tokens[a:b], tokens[b:]))
    if h[3] % 100 < 80:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_fill_in_middle_matches_its_definition(spark, tmp_path):
    rng = random.Random(5)
    texts = ODD * 6 + ["".join(rng.choices("ab .é\n\t<P>", k=rng.randint(1, 60))) for _ in range(300)]
    table(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    made = fill_in_middle.fill_in_middle(table(spark, texts).withColumnRenamed("doc_id", "id"))
    assert {r["id"]: tuple(r)[1:] for r in made.collect()} == {k: rearranged(k, t) for k, t in enumerate(texts)}
    for r in fill_in_middle.middle_filling_documents(spark, str(tmp_path)).collect():
        text = texts[r.doc_id] or ""
        assert r.restored_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert r.output_sha256 == hashlib.sha256(rearranged(r.doc_id, text)[4].encode()).hexdigest()


def test_sentences_as_units():
    texts = ["One two. Three!  Four", "No end ", "", "A. b. "]
    units = fill_in_middle.Units([t.encode() for t in texts], "sentence")
    assert units.size.tolist() == [3, 1, 0, 3]
    assert units.end_of(np.array([2, 1, 0, 1])).tolist() == [len("One two. Three!"), 7, 0, 2]


def test_wavelet_matrix_counts():
    values = np.random.default_rng(1).integers(0, 8, 1000).astype(np.uint8)
    matrix, places = fill_in_middle.WaveletMatrix(values, 3), np.arange(1001)
    for value in range(8):
        assert matrix.count(value, places).tolist() == np.cumsum([0, *(values == value)]).tolist()


def plain_codes(rows, parts, entries, rounds):
    """Codes, errors and codebooks by comparing every part with every entry."""
    x = {k: np.floor(256 * np.array(v, np.float64)).astype(np.int64).reshape(parts, -1)
         for k, v in rows if v is not None and all(c is not None and np.isfinite(c) for c in v)}
    books = np.stack([x[k] for k in sorted(x)[:entries]], 1)
    for turn in range(rounds + 1):
        far = {k: ((books - v[:, None]) ** 2).sum(2) for k, v in x.items()}
        code = {k: d.argmin(1) for k, d in far.items()}
        if turn < rounds:
            new = books.copy()
            for part in range(parts):
                for entry in range(books.shape[1]):
                    own = [x[k][part] for k in x if code[k][part] == entry]
                    if own:
                        new[part, entry] = np.sum(own, 0) // len(own)
            books = new
    return {k: ("".join(f"{c:02x}" for c in code[k]), int(far[k].min(1).sum())) for k in x}, books


def test_vector_codes_match_a_full_comparison(spark, tmp_path):
    rng = np.random.default_rng(3)
    # Coarse values, so that many entries are equal or equally far.
    rows = [(int(k), (rng.integers(-3, 4, 8) / 64).tolist()) for k in rng.permutation(400)]
    rows += [(500, None), (501, [0.0] * 7 + [None]), (502, [0.0] * 7 + [float("nan")]),
             (503, [float("-inf")] + [0.0] * 7), (504, [0.0] * 8), (505, [-1e-30] * 8)]
    data = [(k, v, k % 3 or None, "code", 1) for k, v in rows]
    vectors = spark.createDataFrame(data, "id long, vector array<float>, label int, code string, error int")
    for entries in (16, 1000):
        codes, books = vector_codes.compress(vectors, parts=4, entries=entries)
        want, want_books = plain_codes(rows, 4, entries, vector_codes.ROUNDS)
        digits = max(2, len(f"{books.shape[1] - 1:x}"))
        got = {r.id: (r.code, r.error) for r in codes.collect()}
        if digits == 2:
            assert got == want
        assert {k: e for k, (_, e) in got.items()} == {k: e for k, (_, e) in want.items()}
        assert (books == want_books).all()


def test_vector_codes_of_odd_tables(spark, tmp_path):
    kind = "vec_id long, embedding array<float>, label string"
    spark.createDataFrame([], kind).write.parquet(str(tmp_path / "none/embeddings.parquet"))
    assert vector_codes.compressed_embeddings(spark, str(tmp_path / "none")).collect() == []
    rows = [(k, [k / 100] * 16, ("a", None)[k % 2]) for k in range(10)] + [(3, [0.03] * 16, None), (11, [1.0], "a")]
    spark.createDataFrame(rows, kind).write.parquet(str(tmp_path / "some/embeddings.parquet"))
    got = vector_codes.compressed_embeddings(spark, str(tmp_path / "some")).collect()
    assert sorted(r.vec_id for r in got) == sorted([*range(10), 3])
    assert {r.error for r in got} == {0} and {r.label_error for r in got} == {0}


def test_learned_quality_tells_noise_from_prose(spark):
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randint(2, 7)))
    prose = lambda: " ".join(word() for _ in range(40)).capitalize() + "."
    noise = lambda: " ".join(word() + rng.choice(["$$$", "!!", " |"]) for _ in range(40))
    texts = [(prose, noise)[k % 2]() for k in range(400)] + ODD
    labelled = [(k, t, 1 - k % 2) for k, t in enumerate(texts[:300])] + [(900, "x", None), (901, None, 5)]
    model = quality_classifier.train(spark.createDataFrame(labelled, "key long, text string, label int"))
    docs = table(spark, texts).withColumnRenamed("doc_id", "id")
    got = {r.id: r.score for r in quality_classifier.score(docs, model).collect()}
    assert len(got) == len(texts) and all(0 <= x <= 1 for x in got.values())
    assert all((got[k] > 0.7) == (k % 2 == 0) for k in range(300, 400))
    assert got[400] == got[401]  # null and empty


@pytest.mark.parametrize("labels", [[], [(1, "a b", 1)]])
def test_quality_without_both_labels(spark, labels):
    model = quality_classifier.train(spark.createDataFrame(labels, "key long, text string, label int"))
    scores = [r.score for r in quality_classifier.score(table(spark, ["a", None]).withColumnRenamed("doc_id", "id"), model).collect()]
    assert all(x > 0.9 for x in scores) if labels else scores == [0.5, 0.5]


def test_features_stay_within_their_text():
    texts = [b"ab cde", b"", b"abcdef  g"]
    one, many = [quality_classifier.features([t])[1] for t in texts], quality_classifier.features(texts)
    for k, alone in enumerate(one):
        assert sorted(many[1][many[0] == k]) == sorted(alone)
    # The text's mark, two words, their pair, and the runs of " abcdef " and " g ".
    assert len(one[2]) == 1 + 2 + 1 + (6 + 5 + 4) + 1


def test_held_out_quality(spark, sf_mid):
    found = quality_classifier.classified_documents(spark, sf_mid)
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet")
    held = found.where("held_out").join(labels, "doc_id").collect()
    assert sum(r.predicted == r.quality for r in held) >= 0.95 * len(held)


@pytest.mark.parametrize("n_runs", [0, 1, 3, 8])
def test_merged_runs_are_sorted_and_know_their_prefixes(n_runs):
    rng = random.Random(n_runs)
    runs = [sorted("".join(rng.choices("ab", k=9)).encode() for _ in range(rng.randint(0, 60)))
            for _ in range(n_runs)]
    got = list(suffix_runs.merge([suffix_runs.front_code(r) for r in runs], 9))
    strings = [runs[r][k] for _, r, k in got]
    assert strings == sorted(s for r in runs for s in r)
    assert len({place[1:] for place in got}) == len(got)
    assert [h for h, *_ in got[1:]] == [
        len(os.path.commonprefix([a, b])) for a, b in zip(strings, strings[1:], strict=False)]
