"""Operators on documents against brute-force versions, with odd rows. All texts are made up."""

import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from listing_forecast.llm import (
    components,
    embeddings,
    languages,
    line_duplicates,
    near_duplicates,
    packing,
    personal_data,
    pieces,
    quality_rules,
    repeated_strings,
    suffix_runs,
)

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, lang string, id string, row int, quality int, n_chars long"
ODD = [None, "", " \n\t ", "\n\n", "word", "a b c", "x" * 70_000, "7" * 50_000, "é́ ΑΣ. İ"]


def sentence(rng: random.Random, n: int) -> str:
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n)]
    return " ".join(words).capitalize() + "."


def table(spark, texts):
    """Documents with further columns whose names the operators use themselves."""
    rows = [(k, t, None, "id", 1, None, len(t or "")) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_quality_measures_match_plain_definitions(spark):
    rng = random.Random(1)
    texts = [*ODD, "a b c a b c x y z", "one\ntwo\none\n \none", "# a * b | c"]
    texts += ["\n".join(sentence(rng, 12) for _ in range(8)) for _ in range(5)]
    texts.append(texts[-1] + "\n" + texts[-1])
    got = {r.doc_id: r for r in quality_rules.assess(table(spark, texts)).collect()}
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = Counter(zip(words, words[1:], words[2:], strict=False))
        hit = {
            j for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1
            for j in range(i, i + 3)
        }
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        q = got[k].quality
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(hit),
        )
        assert q.base_failed == (len(words) < 50 or 100 * len(hit) > 50 * len(words))


def test_quality_rules_remove_lines_first(spark):
    rng = random.Random(2)
    body = "\n".join(sentence(rng, 14) for _ in range(6))
    frame = "Home | News | Sport | Weather | Contact | About"
    docs = table(spark, [body, f"{frame}\n{body}\nAll rights reserved.", "\n".join([frame] * 20)])
    kept = {r.doc_id: r for r in quality_rules.drop_low_quality(docs).collect()}
    assert {k: r.text for k, r in kept.items()} == {0: body, 1: body}
    assert kept[1].n_chars == len(body)


def test_pieces_are_the_tokenizers_ids_and_fill_sequences(spark):
    from tokenizers import Tokenizer

    model, rng = Tokenizer.from_file(TOKENIZER), random.Random(3)
    texts = [*ODD, *(sentence(rng, rng.randint(1, 900)) for _ in range(150))]
    # The tokenizer's own marks, as they are written and otherwise, alone and within words.
    texts += ["A <|endoftext|> b", "End<|endoftext|>Again. <|startoftext|>.", "<|ENDOFTEXT|> <|End", "ΑΣ<|x|>.",
              "<|endoftext|>,<|endoftext|>a,"]
    rows = packing.pack_documents(table(spark, texts), TOKENIZER).collect()
    by_doc = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        by_doc.setdefault(r.doc_id, []).append(r)
    for k, text in enumerate(texts):
        ids = [*model.encode(text or "", add_special_tokens=False).ids, 0]
        parts = [ids[i : i + 2048] for i in range(0, len(ids), 2048)]
        assert [(r.piece, r.start, r.length) for r in by_doc[k]] == [
            (n, 2048 * n, len(p)) for n, p in enumerate(parts)
        ]
        assert [r.ids_crc32 for r in by_doc[k]] == [
            zlib.crc32(b"".join(i.to_bytes(4, "little") for i in p)) for p in parts
        ]
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048
    gaps = []  # plain best fit, longest first
    for n in sorted((r.length for r in rows), reverse=True):
        best = min((g for g in gaps if g >= n), default=None)
        if best is not None:
            gaps.remove(best)
        gaps.append((2048 if best is None else best) - n)
    assert len(sequences) <= len(gaps)


@pytest.mark.parametrize("seed", range(20))
def test_plan_uses_every_piece_once(seed):
    import numpy as np

    rng = np.random.default_rng(seed)
    counts = rng.integers(0, 6, 41) * (rng.random(41) < 0.4)
    counts[0] = 0
    used = Counter()
    for lengths, times in packing.plan(counts, 40):
        assert sum(lengths) <= 40
        used.update({n: c * times for n, c in Counter(lengths).items()})
    assert used == Counter({n: int(c) for n, c in enumerate(counts) if c})


def test_components(spark):
    rng = random.Random(4)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    links += [(1000 + k, 1001 + k) for k in range(40)] + [(5000, 5001 + k) for k in range(50)]
    label = {x: x for link in links for x in link}
    for _ in label:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    got = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    linked = {x for a, b in links if a != b for x in (a, b)}
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(linked) and dict(rows) == {x: label[x] for x in linked}
    assert components.connected_components(
        spark.createDataFrame([], "a long, b long")).collect() == []


def similarity(a: str, b: str) -> float:
    def bag(text):
        w = text.split()
        return Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4)))

    x, y = bag(a), bag(b)
    return (x & y).total() / (x | y).total()


def test_near_duplicates_equal_all_pairs(spark):
    rng, texts = random.Random(5), [*ODD, "", "word"]
    for _ in range(25):
        base = sentence(rng, rng.randint(20, 200)).split()
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 5)):
            other = list(base)
            for _ in range(rng.randint(0, 1 + len(base) // 25)):
                other[rng.randrange(len(other))] = "changed"
            texts.append(" ".join(other))
    texts += ["la " * 400 + "end", "la " * 420 + "end", "la " * 90 + "end"]
    label = {k: k for k, t in enumerate(texts)}
    links = [
        (a, b) for a, b in itertools.combinations(label, 2)
        if (texts[a] or "").split() and (texts[b] or "").split()
        and similarity(texts[a], texts[b]) >= 0.8
    ]
    for _ in label:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    docs = table(spark, texts)
    got = near_duplicates.near_duplicate_classes(docs.select(docs.doc_id.alias("id"), "text"))
    assert {r.id: r.class_id for r in got.collect()} == label
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(label.values())


def test_near_duplicates_in_large_groups(spark):
    """Made-up copies that resemble only their original, and two equal pages of a common template."""
    rng = random.Random(15)
    original, template = sentence(rng, 400).split(), sentence(rng, 300)
    texts = []
    for k in range(300):
        copy = list(original)
        for block in range(8):
            copy[50 * block + rng.randrange(5, 45)] = f"changed{k}"
        texts.append(" ".join(copy))
    assert similarity(texts[0], texts[1]) < 0.8 <= similarity(texts[0], " ".join(original))
    texts.insert(150, " ".join(original))
    pages = [f"{template} {sentence(rng, 60)}" for _ in range(200)]
    assert similarity(pages[0], pages[1]) < 0.8
    texts += [*pages, pages[77] + " More."]
    docs = table(spark, texts).selectExpr("doc_id id", "text")
    got = {r.id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert got == {k: 0 if k < 301 else 378 if k == 501 else k for k in range(502)}


def test_near_duplicates_in_families_equal_all_pairs(spark):
    """Made-up edits of two related texts, up to far beyond the threshold and of different lengths."""
    rng = random.Random(21)
    first = sentence(rng, 150).split()
    second = first[:110] + sentence(rng, 40).split()
    texts = []
    for k in range(220):
        copy = list((first, second)[k % 2])
        for _ in range(rng.randint(0, 9)):
            place = rng.randrange(len(copy))
            copy[place : place + rng.randint(0, 2)] = rng.choice([[], ["new"], [f"new{k}"], ["more", f"new{k % 5}"]])
        texts.append(" ".join(copy))
    label = list(range(len(texts)))
    links = [pair for pair in itertools.combinations(label, 2) if similarity(*(texts[k] for k in pair)) >= 0.8]
    for _ in range(12):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    assert 20 < len(set(label)) < 200
    docs = table(spark, texts).selectExpr("doc_id id", "text")
    got = {r.id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert [got[k] for k in range(len(texts))] == label


def test_signatures_estimate_weighted_similarity():
    import numpy as np

    rng = np.random.default_rng(6)
    x, y = rng.integers(1, 40, 60), rng.integers(1, 40, 60)
    element = rng.integers(0, 1 << 62, 60).astype(np.uint64)
    sig = near_duplicates.signatures(
        np.repeat([0, 1], 60), np.tile(element, 2), np.concatenate([x, y]), 2, 8192
    )
    true = np.minimum(x, y).sum() / np.maximum(x, y).sum()
    assert abs((sig[0] == sig[1]).mean() - true) < 0.025


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(rng, text, n):
    for _ in range(n):
        k = rng.randrange(len(text) + 1)
        text = rng.choice([text[:k] + text[k + 1 :], text[:k] + "é" + text[k:],
                           text[:k] + "z" + text[k + 1 :]])
    return text


def test_edit_automaton():
    rng = random.Random(7)
    for _ in range(3000):
        a = "".join(rng.choices("ab", k=rng.randint(0, 12)))
        b = edited(rng, a, rng.randint(0, 4)) if a else "".join(rng.choices("ab", k=3))
        for k in range(4):
            assert line_duplicates.within(a, b, k) == (distance(a, b) <= k)


def test_similar_lines_equal_all_pairs(spark):
    rng, lines = random.Random(8), ["", "Short.", "Short!", "x" * 45, "x" * 46, "x" * 48]
    for _ in range(40):
        base = sentence(rng, rng.randint(3, 14))
        lines += [base] + [edited(rng, base, rng.randint(0, 3)) for _ in range(4)]
    docs = table(spark, ["\n".join(lines[k::12]) for k in range(12)] + ODD)
    found = line_duplicates.lines_of(docs.select("text", "doc_id").withColumnRenamed("doc_id", "id"))
    text = {r.line_hash: r.line for r in found.collect()}
    got = {frozenset((text[r.a], text[r.b]))
           for r in line_duplicates.similar_lines(found).collect()}
    assert got == {
        frozenset((a, b)) for a, b in itertools.combinations(set(text.values()), 2)
        if abs(len(a) - len(b)) < 3 and distance(a, b) <= min(2, min(len(a), len(b)) // 20)
    }
    kept = line_duplicates.drop_duplicate_lines(docs)
    assert kept.columns == docs.columns
    left = [x for r in kept.collect() for x in (r.text or "").split("\n") if len(x) >= 20]
    assert len(left) == len(set(left))


def test_personal_data_patterns(spark):
    texts = [
        *ODD, "é a.b@c.de_f@g.h @x.y a@b", "1.2.3.4.5.6.7.8 256.1.1.1 001.002.003.004",
        "4111 1111-1111 1111 and 4111111111111112, +1 (212) 555-0100. +12",
        "me@mail.example +49 30 1234567",
    ]
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def fits(kind, text):
        digits = re.sub("[^0-9]", "", text)
        if kind == "ip":
            return all(int(x) < 256 for x in text.split("."))
        return kind == "email" or (
            9 <= len(digits) <= 15 if kind == "phone"
            else 12 <= len(digits) <= 19 and personal_data.luhn(digits)
        )

    found, _ = personal_data.find_personal_data(table(spark, texts).selectExpr("doc_id id", "text"))
    got = {r.id: r.spans for r in found.collect()}
    for k, text in enumerate(texts):
        if text and len(text) > 1000:
            assert got[k] == ""
            continue
        spans = sorted(
            (m.start(), n, f"{kind}:{m.start()}:{m.end()}")
            for n, (kind, p) in enumerate(patterns.items())
            for m in re.finditer(p, text or "") if fits(kind, m[0])
        )
        assert got[k] == ",".join(s for _, _, s in spans)
    assert personal_data.luhn("4111111111111111") and not personal_data.luhn("4111111111111112")
    assert hashlib.sha256(b"").hexdigest().startswith("e3b0")


def test_words_that_disclose_a_value_go(spark):
    """A made-up nickname stands beside one address only; common words stand everywhere."""
    rng = random.Random(9)
    texts = [f"{sentence(rng, 5)} Write to Zorblax at zed@mail.example today {k}x." for k in range(6)]
    texts += [f"Write to the office today, {sentence(rng, 9)}" for _ in range(60)]
    clean = {r.doc_id: r.text for r in
             personal_data.remove_personal_data(table(spark, texts)).collect()}
    assert len(clean) == len(texts)
    assert all("Zorblax" not in clean[k] and "[email]" in clean[k] for k in range(6))
    assert all("Write to" in clean[k] and "today" in clean[k] for k in range(6))
    assert all(clean[k] == texts[k] for k in range(6, 66))


def test_words_that_disclose_a_domain_go(spark):
    """A made-up firm whose people each write from an address of their own."""
    rng = random.Random(17)
    texts = [f"{sentence(rng, 5)} Work at Vexmor, write to user{k}@vexmor.example today." for k in range(6)]
    texts += [f"Work at home, {sentence(rng, 9)} today" for _ in range(60)]
    clean = {r.doc_id: r.text for r in
             personal_data.remove_personal_data(table(spark, texts)).collect()}
    assert all("Vexmor" not in clean[k] and "Work at" in clean[k] and "today" in clean[k] for k in range(6))
    assert all(clean[k] == texts[k] for k in range(6, 66))


def test_disclosing_words_go_from_whole_texts(spark):
    """A made-up short name in the heading, far from the address in the footer; copies of one text
    are no evidence against its other words."""
    rng = random.Random(16)
    texts = [f"Page of Zyx. {sentence(rng, 60)} Zyx says so. {sentence(rng, 60)} Mail: q@mail.example"
             for _ in range(4)]
    texts += [f"Page of others. {sentence(rng, 60)} He says so. Mail us." for _ in range(60)]
    texts += [f"Quuxly {sentence(rng, 40)} p@mail.example"] * 5
    clean = {r.doc_id: r.text for r in
             personal_data.remove_personal_data(table(spark, texts)).collect()}
    assert all("Zyx" not in clean[k] and "says so" in clean[k] for k in range(4))
    assert all(clean[k] == texts[k] for k in range(4, 64))
    assert all(clean[k] == texts[k].replace("p@mail.example", "[email]") for k in range(64, 69))


def test_pipeline_handles_odd_and_empty_tables(spark):
    rng = random.Random(10)
    body = ["\n".join(sentence(rng, 15) for _ in range(5)) for _ in range(6)]
    for texts in ([*ODD, *body, body[0], body[1] + " More."], []):
        docs = table(spark, texts)
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, "")
            assert docs.columns == SCHEMA.replace(",", "").split()[::2]
        packed = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
        # Of the near copy, the line that differs is left.
        left = {len(ODD) + k for k in (0, 1, 2, 3, 4, 5, 7)}
        assert {r.doc_id for r in packed} == (left if texts else set())


def test_repeated_strings_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "id long, text string")
    assert repeated_strings.remove_repeats(docs).collect() == []


@pytest.mark.parametrize("window", [80, 100])
def test_repeated_strings_equal_brute_force(spark, window, monkeypatch):
    monkeypatch.setattr(suffix_runs, "RUN", 300)  # several runs a task, and several ranges
    monkeypatch.setattr(suffix_runs, "RANGE", 500)
    monkeypatch.setattr(suffix_runs, "TEXTS", 2)
    rng, texts = random.Random(11), [*ODD[:6], "é" * 300, "ab" * 200]
    shared = [sentence(rng, 60) for _ in range(4)]
    for _ in range(40):
        parts = [sentence(rng, rng.randint(1, 30)) for _ in range(3)]
        cut = rng.choice(shared)
        parts.insert(rng.randint(0, 3), cut[rng.randint(0, 99) : len(cut) - rng.randint(0, 99)])
        texts.append(" ".join(parts))
    texts += texts[-2:]
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + window] for t in data for i in range(len(t) - window + 1))
    docs = table(spark, texts).selectExpr("doc_id id", "text", "row")
    got = {r.id: r for r in repeated_strings.remove_repeats(docs, window).collect()}
    assert len(got) == len(texts)
    for k, t in enumerate(data):
        gone = bytearray(len(t) + 1)
        for i in range(len(t) - window + 1):
            if seen[t[i : i + window]] > 1:
                gone[i : i + window] = b"\1" * window
        left = bytes(c for c, g in zip(t, gone, strict=False) if not g)
        r = got[k]
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == (
            len(t), sum(gone), bytes(gone).count(b"\1\0"), hashlib.sha256(left).hexdigest()), k


def test_pieces_maximise_the_score_and_decode(spark):
    model_path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, rng = pieces.vocabulary(model_path), random.Random(14)
    texts = [*ODD, "  two  spaces ▁ and\n\nlines\t", "the " * 300, "naïve café 😀"]
    docs = table(spark, texts).selectExpr("doc_id id", "text", "row")
    encoded = pieces.encode_pieces(docs, model_path)
    assert all(r.round_trip and r.n_ids == len(r.ids) for r in encoded.collect())
    decoded = {r.id: r.text for r in pieces.decode_pieces(encoded, model_path).collect()}
    assert decoded == {k: t or "" for k, t in enumerate(texts)}
    known = {b: k for k, b in enumerate(model.bytes) if k not in model.byte.values()}
    for text in ["hello", " theory", " unbelievable", "".join(rng.choices("thequick", k=9))]:
        best = [0.0] + [-1e9] * len(text)
        for i, j in itertools.combinations(range(len(text) + 1), 2):
            if (piece := known.get(text[i:j].encode())) is not None:
                best[j] = max(best[j], best[i] + model.score[piece])
        got = sum(model.score[k] for k in model.segment(text.encode()))
        assert abs(got - best[-1]) < 1e-6


def test_languages_on_held_out_texts(spark, sf_mid):
    rows = languages.document_languages(spark, sf_mid).collect()
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf_mid}/documents.parquet").collect()}
    held = [r for r in rows if r.held_out]
    assert len(rows) == len(truth)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)
    assert sum(r.lang_pred == truth[r.doc_id] for r in held) > 0.97 * len(held)
    assert all(0 <= r.score <= 1 for r in rows)


def test_languages_of_odd_rows(spark):
    docs = table(spark, ODD).selectExpr("doc_id id", "text", "row")
    model = languages.train(table(spark, ODD).selectExpr("doc_id key", "text", "lang"))
    assert model == {}
    assert {r.lang_pred for r in languages.identify(docs, model).collect()} == {"und"}


def test_similar_vectors_equal_all_pairs(spark):
    import numpy as np

    rng, rows = np.random.default_rng(15), []
    for _ in range(60):
        base = rng.normal(size=24)
        for _ in range(4):
            rows.append((base + rng.normal(size=24) * rng.choice([0, 0.1, 0.2]), int(rng.integers(2))))
    vectors = [([float(x) for x in np.float32(v)], label) for v, label in rows]
    odd = [(None, 1), ([], 1), ([0.0] * 24, 1), ([float("nan")] * 24, 1), ([None, 1.0], 1),
           ([1.0, 2.0], None), ([1.0, 2.0], 1), ([2.0, 4.0], 1), (vectors[0][0], None)]
    table_rows = [(k, v, label) for k, (v, label) in enumerate(vectors + odd)]
    found = embeddings.similar_vectors(
        spark.createDataFrame(table_rows, "id long, vector array<float>, label int")).collect()
    links = {k: set() for k, _, _ in table_rows}
    for (a, x, p), (b, y, q) in itertools.combinations(table_rows, 2):
        bad = [v for v in (x, y) if not v or None in v or not np.isfinite(v).all() or not any(v)]
        if p is None or p != q or bad or len(x) != len(y):
            continue
        x, y = np.array(x), np.array(y)
        if x @ y / np.sqrt((x @ x) * (y @ y)) >= 0.98:
            links[a].add(b)
            links[b].add(a)
    got = {r.id: r for r in found}
    assert len(found) == len(table_rows)
    total = sum(map(len, links.values()))
    assert 0.98 * total <= sum(r.n_links for r in found) <= total
    assert all(got[k].n_links <= len(links[k]) for k in links)
    assert all(got[k].kept == (got[k].component_id == k) for k in links)
