"""Text operators against brute force, exact round trips and held-out labels, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from framewise.llm import (
    attention,
    byte_bpe,
    components,
    decontamination,
    license_scan,
    lm_scoring,
    simhash,
    substring_dedup,
    token_counts,
    toxicity,
    url_reputation,
    vector_search,
)

TOKENIZERS = os.environ.get("TOKENIZER_DIR")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no tokenizer files")
VOCABULARY = [a + b for a in ("ka", "lo", "mi", "nu", "re", "so", "té") for b in ("", "ba", "di", "fu", "ge", "ho")]


def prose(seed: int, size: int) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=size))


def table(spark, rows):
    """Documents with an extra column whose name clashes with internal ones."""
    return spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, repeats string")


def odd_rows() -> list[tuple[int | None, str | None]]:
    shared = prose(1, 70)
    near = shared.split()
    return [
        (1, shared), (2, "intro " + shared), (3, shared.replace(" ", "\n")), (4, None), (5, ""), (6, " \t\n"),
        (7, "one two three"), (8, prose(2, 49)), (9, prose(3, 5_000) + " " + shared), (10, shared), (10, shared),
        (None, shared), (11, " ".join(near[:30] + ["other"] + near[31:])), (12, "ONE two\x0bthree"), (13, "é\u00a0b c d e"),
        (14, "repeat " * 120),
    ]


def split(text: str | None) -> list[str]:
    return [w.decode() for w in (text or "").encode().split()]


def test_repeated_passages_match_brute_force(spark):
    rows = odd_rows()
    first: dict[tuple, int] = {}
    for doc_id, text in rows:
        if doc_id is not None:
            w = split(text)
            for i in range(len(w) - 49):
                key = tuple(w[i : i + 50])
                first[key] = min(first.get(key, doc_id), doc_id)
    want = []
    for doc_id, text in rows:
        w, gone = split(text), set()
        for i in range(len(w) - 49 if doc_id is not None else 0):
            if first[tuple(w[i : i + 50])] < doc_id:
                gone.update(range(i, i + 50))
        want.append((doc_id, len(w), len(gone), [x for i, x in enumerate(w) if i not in gone]))
    found = [(r.doc_id, r.n_words, r.n_removed, split(r.text)) for r in substring_dedup.remove_repeated_passages(table(spark, rows)).collect()]
    assert sorted(found, key=repr) == sorted(want, key=repr)


def test_passage_stage_keeps_rows_with_null_and_repeated_ids(spark):
    shared = prose(1, 70)
    rows = [(1, shared, "a"), (2, shared + " end", "b"), (3, "short", "c"), (3, "other", "d"), (3, "short", "e"), (None, shared, "f"), (None, "x", "g"), (4, shared, "h"), (5, None, "i")]
    docs = spark.createDataFrame([(d, t, "en", s, len(t or "")) for d, t, s in rows], "doc_id long, text string, lang string, source string, n_chars long")
    found = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    assert found.columns == docs.columns
    want = [(d, "end" if s == "b" else t, "en", s, 3 if s == "b" else t and len(t)) for d, t, s in rows if s != "h"]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(want, key=repr)


def test_difference_cover_meets_every_shift():
    period, cover = substring_dedup.PERIOD, substring_dedup.COVER
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def plain_fingerprint(text: str | None) -> int:
    w = [x.decode() for x in (text or "").encode().lower().split()]
    shingles = [" ".join(w[i : i + 4]) for i in range(max(1, len(w) - 3))] if w else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_groups_match_brute_force(spark):
    rows = odd_rows()
    prints = [plain_fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 4:
                    group[i] = group[j] = min(group[i], group[j])
    smallest = {g: min((d for (d, _), h in zip(rows, group) if h == g and d is not None), default=None) for g in group}
    want = [(d, p, smallest[g]) for (d, _), p, g in zip(rows, prints, group)]
    found = [(r.doc_id, r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicate_groups(table(spark, rows)).collect()]
    assert sorted(found, key=repr) == sorted(want, key=repr)


def test_links_reach_exactly_the_largest_distance():
    rng = random.Random(0)
    base = [rng.getrandbits(64) for _ in range(40)]
    values = np.array(sorted({b ^ sum(1 << i for i in rng.sample(range(64), n)) for b in base for n in (0, 4, 5)}), np.uint64)
    linked = set()
    for lead in range(64):
        a, b = simhash.meeting_links(values, lead, 6, 2)
        linked |= {*a.tolist(), *b.tolist()}
    near = {int(v) for v in values if any(0 < (int(v) ^ int(o)).bit_count() <= 4 for o in values)}
    assert linked == near


@pytest.mark.parametrize("most", [1, 2, 3, 4, 5])
def test_links_join_what_lies_within_odd_and_even_distances(most):
    rng = random.Random(most)
    base = [rng.getrandbits(64) for _ in range(12)]
    values = np.array(sorted({b ^ sum(1 << i for i in rng.sample(range(64), n)) for b in base for n in (0, 1, 2, 3, 4, 5, 6)}), np.uint64)

    def groups(links: list[tuple[int, int]]) -> dict[int, int]:
        own = {int(v): int(v) for v in values}
        for _ in values:
            for a, b in links:
                own[a] = own[b] = min(own[a], own[b])
        return own

    radius, links = (most + 1) // 2, []
    for lead in range(64):
        a, b = simhash.meeting_links(values, lead, 6, radius, most)
        links += zip(a.tolist(), b.tolist())
    near = [(int(a), int(b)) for a in values for b in values if (int(a) ^ int(b)).bit_count() <= most]
    assert groups(links) == groups(near)


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(200, 200), (None, 3)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(31)}, **{i: 100 for i in range(100, 140)}}


@needs_tokenizers
def test_token_counts_equal_the_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    rows = [*odd_rows(), (20, "a<|endoftext|>b I'M 12 don't..."), (21, "ΑΣ́ 😀 aaaaaa ====")]
    with open(path, encoding="utf-8") as file:
        found = token_counts.token_counts(table(spark, rows), file.read()).collect()
    library = Tokenizer.from_file(path)
    want = [(d, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for d, t in rows]
    assert sorted(map(tuple, found), key=repr) == sorted(want, key=repr)


@needs_tokenizers
def test_byte_bpe_round_trip_equals_the_rank_library(spark):
    import base64

    import tiktoken

    ranks = byte_bpe.read_ranks()
    table_of = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    library = tiktoken.Encoding("plain", pat_str=lm_scoring.PATTERN, mergeable_ranks=table_of, special_tokens={})
    rows = [*odd_rows(), (20, "x<|endoftext|> 　y  \n z ======"), (21, "👩‍👩‍👧 ñ\r\n\r\n")]
    found = [(r.doc_id, r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in byte_bpe.round_trip(table(spark, rows)).collect()]
    want = []
    for doc_id, text in rows:
        ids = library.encode_ordinary(text or "")
        want.append((doc_id, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()))
    assert sorted(found, key=repr) == sorted(want, key=repr)
    model = byte_bpe.tokenizer(ranks)
    text = "a 👩 b"
    spans = model.offsets(model.encode([text])[0])
    assert spans[0][0] == 0 and spans[-1][1] == len(text) and all(a < b for a, b in spans)


def test_toxicity_learns_and_locates_sentences(spark):
    # Made-up insults stand for toxic words.
    insults = ("grubflap", "snorkwit")
    rows, labels = [], []
    for i in range(600):
        bad = i % 4 == 0
        lines = [prose(1000 * i + j, 8) for j in range(6)]
        if bad:
            lines[3] += " " + insults[i // 4 % 2]
        rows.append((i, ". ".join(lines)))
        labels.append((i, int(bad)))
    docs = table(spark, rows)
    model = toxicity.train(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    found = toxicity.score(docs, model).join(spark.createDataFrame(labels, "doc_id long, toxic int"), "doc_id")
    kept_out = found.where(toxicity.held_out("doc_id")).collect()
    assert all(zlib.crc32(str(r.doc_id).encode()) % 4 == 2 for r in kept_out)
    assert np.mean([r.predicted == r.toxic for r in kept_out]) > 0.95
    assert all(r.offending == [3] for r in kept_out if r.toxic and r.predicted)
    odd = {r.doc_id: r for r in toxicity.score(table(spark, odd_rows()), model).collect()}
    assert odd[4].score == odd[5].score == 0 and all(0 <= r.score <= 1 for r in odd.values())


def test_url_rules_and_parts(spark):
    urls = ["HTTP://A.Example.ORG/es/x?y", None, "no scheme", "x://org/", "x://Zorg/", "://com/de/#a", "x://b.com/fr/?q", "x://example.org/en/1", "x://org?/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    none = spark.createDataFrame([], "doc_id int, quality int, toxic int")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_reputation.judge_pages(pages, none).collect()}
    assert found == {
        0: ("a.example.org", "/es/x", "example.org/es/", "block"), 1: ("", "", None, "allow"), 2: ("", "", None, "allow"),
        3: ("org", "/", "org/", "allow"), 4: ("zorg", "/", None, "allow"), 5: ("com", "/de/", "com/de/", "block"),
        6: ("b.com", "/fr/", "com/fr/", "allow"), 7: ("example.org", "/en/1", "example.org/en/1", "block"), 8: ("org", "", None, "allow"),
    }


def test_bad_hosts_are_blocked_and_rare_ones_shrunk(spark):
    rows = [(i, f"x://{'bad' if i % 2 else 'good'}.net/{i}", int(i % 2 == 0)) for i in range(400)] + [(1000, "x://once.net/", 0)]
    pages = spark.createDataFrame(rows, "page_id int, url string, quality int")
    labels = pages.select(F.col("page_id").alias("doc_id"), "quality", F.lit(0).alias("toxic"))
    found = {r.host: r for r in url_reputation.judge_pages(pages, labels).collect()}
    assert (found["bad.net"].verdict, found["good.net"].verdict, found["once.net"].verdict) == ("block", "allow", "allow")
    assert found["bad.net"].good_rate < found["once.net"].good_rate < found["good.net"].good_rate


def test_hosts_without_labels_are_judged_by_their_domain(spark):
    rows = [(i, f"x://h{i % 8}.{'bad' if i % 2 else 'good'}{i % 3}.net/{i}", i % 2 == 0) for i in range(600)]
    rows += [(1000, "x://new.bad1.net/", None), (1001, "x://new.good1.net/", None), (1002, "x://unseen.net/", None), (1003, "x://a.unseen.example/", None)]
    pages = spark.createDataFrame(rows, "page_id int, url string, good boolean")
    labels = pages.select(F.col("page_id").alias("doc_id"), F.col("good").cast("int").alias("quality"), F.lit(0).alias("toxic"))
    found = {r.page_id: r for r in url_reputation.judge_pages(pages, labels.where("quality is not null")).collect()}
    assert [found[i].verdict for i in range(1000, 1004)] == ["block", "allow", "allow", "allow"]
    assert found[1000].good_rate < found[1002].good_rate < found[1001].good_rate


def test_one_bad_page_does_not_block_its_neighbours(spark):
    rows = [(i, f"x://h{i % 2}.d{i // 20}.net/{i}", int(i % 5 > 1)) for i in range(400)] + [(1000, "x://a.once.net/", 0), (1001, "x://b.once.net/", None)]
    pages = spark.createDataFrame(rows, "page_id int, url string, quality int")
    labels = pages.select(F.col("page_id").alias("doc_id"), "quality", F.lit(0).alias("toxic"))
    found = {r.page_id: r.verdict for r in url_reputation.judge_pages(pages, labels).collect()}
    assert (found[1000], found[1001]) == ("allow", "allow")


def test_license_notices(spark):
    rows = [
        (1, "text\nLicensed under the Apache License, Version 2.0."), (2, "released under the MIT licence, see below"),
        (3, "Licensed under the Apache License, Version 1.1."), (4, "he has a licence to drive"), (5, None), (6, ""),
        (7, "GNU General Public License version 3.0"), (8, "Licensed under CC BY-NC-SA 4.0."),
    ]
    found = {(r.doc_id, r.line, r.license) for r in license_scan.scan_licenses(table(spark, rows)).collect()}
    assert found == {(1, 1, "Apache-2.0"), (2, 0, "MIT"), (7, 0, "GPL-3.0"), (8, 0, "CC-BY-NC-SA-4.0")}


def test_license_notices_over_lines_and_side_by_side(spark):
    bsd = "/* Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that the following conditions\n * are met:"
    isc = "x\nPermission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided"
    gpl = "you can redistribute it under the terms of the GNU General Public License as published by\nthe Free Software Foundation, either version 3 of the License, or"
    both = prose(1, 90) + " Released under the MIT License. Data: licensed under CC BY 4.0. " + prose(2, 90) + " Licensed under the Apache License, Version 2.0."
    rows = [(1, bsd), (2, isc), (3, gpl), (4, both), (5, "# SPDX-License-Identifier: MPL-2.0"), (6, gpl.replace("version 3", "version 4"))]
    found = sorted((r.doc_id, r.line, r.license) for r in license_scan.scan_licenses(table(spark, rows)).collect())
    assert found == [(1, 0, "LicenseRef-BSD"), (2, 1, "ISC"), (3, 0, "GPL-3.0"), (4, 0, "Apache-2.0"), (4, 0, "CC-BY-4.0"), (4, 0, "MIT"), (5, 0, "MPL-2.0")]


def test_every_notice_is_told_from_all_others():
    scanner = license_scan.LicenseScanner()
    for number, (name, text) in enumerate(license_scan.NOTICES):
        found = scanner.scan(f"{prose(number, 60)}. {text}\n{prose(number + 1, 60)}")
        assert [(line, license) for line, license, *_ in found] == [(0, name)], text


@pytest.mark.parametrize(("text", "license"), [
    ("Creative Commons Attribution-Share Alike 3.0 Unported", ["CC-BY-SA-3.0"]), ("available under CC BY 3.0", ["CC-BY-3.0"]),
    ("Text is available under the Creative Commons Attribution-ShareAlike License; additional terms may apply.", ["LicenseRef-CC-BY-SA"]),
    ("Eclipse Public License - v 2.0", ["EPL-2.0"]), ("BSD 2-Clause License", ["BSD-2-Clause"]), ("License: GPLv2+", ["GPL-2.0"]),
    ("CC0 1.0 Universal", ["CC0-1.0"]), ("an MIT license plate", []), ("Apache License, Version 1.1", []),
])
def test_common_ways_to_name_a_license(text, license):
    assert [found[1] for found in license_scan.LicenseScanner().scan(text)] == license


@pytest.mark.parametrize(("text", "found"), [
    ("wir gehen mit licensed under the terms", []), ("Apache 2.0 licensed under the terms of", ["Apache-2.0"]),
    ("mit released under the MIT license mit", ["MIT"]),
])
def test_a_telling_word_before_words_of_a_notice_ends_the_scan(text, found):
    """"mit" is also a German word. What follows it resembles a notice more than what is before it."""
    assert [license for _, license, *_ in license_scan.LicenseScanner().scan(text)] == found


def test_savings_choose_the_license():
    """Without a compressor that can tell notices apart, the right ones are not even looked at."""

    class Constant:
        def compress(self, data: bytes) -> bytes:
            return bytes(5)

    scanner = license_scan.LicenseScanner()
    scanner.given = [Constant()] * len(scanner.given)
    permission = next(text for name, text in license_scan.NOTICES if text.startswith("Permission to use"))
    assert not list(scanner.scan(permission + " " + prose(1, 50)))


def test_leaks_of_exact_and_reworded_items(spark):
    items = [(i, prose(50 + i, 30) + ". " + prose(90 + i, 8) + ".") for i in range(20)]
    reworded = items[3][1].split()
    reworded[5] = reworded[14] = "changed"
    rows = [(1, prose(7, 300)), (2, prose(8, 90) + " " + items[2][1].upper() + " " + prose(9, 90)), (3, " ".join(reworded)), (4, None), (5, "")]
    found = decontamination.find_leaks(table(spark, rows), spark.createDataFrame([*items, (99, None), (98, "")], "item_id int, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(2, 2), (3, 3)}


def test_telling_words_count_with_marks_around_them():
    known = decontamination.Benchmark([(1, prose(1, 40))])
    word = min(known.terms)
    tokens = [b"other"] * 20 + [word, b"(" + word + b'),"', word + b"-" + word, b"..."]
    passages, terms = known.entries(tokens)
    assert sorted(passages.tolist()) == [0, 0, 1, 1] and set(terms.tolist()) == {known.terms[word]}


def test_long_items_are_found_whole_and_reworded(spark):
    letters = random.Random(1)
    known = ["".join(letters.choices("abcdefghijklmnoprstuvwz", k=letters.randint(3, 9))) for _ in range(3_000)]

    def long_prose(seed: int, size: int) -> str:
        return " ".join(random.Random(seed).choices(known, k=size))

    items = [(i, long_prose(i, 392) + ". " + long_prose(50 + i, 8) + ".") for i in range(8)]
    reworded = items[5][1].split()
    reworded[::9] = ["changed"] * len(reworded[::9])
    rows = [(1, long_prose(100, 900)), (2, long_prose(101, 75) + " " + items[2][1] + " " + long_prose(102, 90)), (3, " ".join(reworded)), (4, " ".join(items[6][1].split()[:200]))]
    found = decontamination.find_leaks(table(spark, rows), spark.createDataFrame(items, "item_id int, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(2, 2), (3, 5)}


def test_neighbours_reach_brute_force_recall(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(1200, 24)).astype(np.float32)
    vectors[10:40] = vectors[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5001, [0.0] * 24), (5002, [float("nan")] * 24), (5003, [None] * 24), (5004, [1.0])]
    found = vector_search.nearest_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0).collect()
    exact, hits = vectors.astype(float), 0
    for query in range(0, 1200, 20):
        near = (exact * exact[query]).sum(1)
        near[query] = -np.inf
        want = np.lexsort((np.arange(1200), -near))[:20].tolist()
        got = [r.vec_id for r in sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)]
        hits += len({*want} & {*got})
        assert len(got) == 20 and (query or got == want)
    assert hits / 1200 >= 0.9
    assert vector_search.nearest_vectors(spark.createDataFrame(odd[:2], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0


@needs_tokenizers
def test_word_scores_match_brute_force_and_model_is_finite(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "FREQUENT_WORDS", 15)  # most words meet their counts in the join
    rows = [(i, prose(i, 60)) for i in range(40)] + [(100, None), (101, "UNSEEN words"), (102, ""), (None, "ka")]
    found = lm_scoring.score_documents(table(spark, rows), byte_bpe.read_ranks()).collect()
    out = {d: d is None or zlib.crc32(str(d).encode()) % 7 == 2 for d, _ in rows}
    tokens = {d: [*split((t or "").lower()), None] for d, t in rows}
    counts = Counter(w for d, ws in tokens.items() if not out[d] for w in ws)
    total = sum(counts.values())
    for r in found:
        ws = tokens[r.doc_id]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (out[r.doc_id], len(ws), sum(counts[w] > 0 for w in ws), total)
        assert r.base_score == pytest.approx(base) and r.score < 0 and math.isfinite(r.score)


@needs_tokenizers
def test_model_counts_every_pair_of_subwords(spark, monkeypatch):
    """Scores do not depend on how many pairs travel to the tasks and how many meet their counts in the join."""
    docs = table(spark, [(i, prose(i, 60)) for i in range(40)] + [(100, None), (101, "UNSEEN words")])
    every = {r.doc_id: r.score for r in lm_scoring.score_documents(docs, byte_bpe.read_ranks()).collect()}
    monkeypatch.setattr(lm_scoring, "FREQUENT_PAIRS", 5)
    few = {r.doc_id: r.score for r in lm_scoring.score_documents(docs, byte_bpe.read_ranks()).collect()}
    assert few == pytest.approx(every, rel=1e-5)


@needs_tokenizers
def test_words_and_pairs_are_counted_from_encoded_texts(spark):
    """Once a text is encoded, its subwords alone tell its words, those with Unicode spaces inside too."""
    texts = [prose(i, 60) for i in range(30)] + [None, "", "Ab ba ab\u00a0ba \u00a0 x\u2003\u2003y ab\u00a0ba"]
    ranks = byte_bpe.read_ranks()
    units = lm_scoring.subwords(ranks)
    tokens = [(t or "").lower().encode().split() for t in texts]
    ids = [units.encode(t).tolist() for t in tokens]
    counts = lm_scoring.corpus_counts(lm_scoring.encoded(table(spark, [*enumerate(texts)]), ranks), ranks).where("n > 0").collect()
    found = {kind: sorted(r.n for r in counts if r.kind == kind) for kind in (lm_scoring.WORD, lm_scoring.SUBWORD, lm_scoring.PAIR)}
    assert found[lm_scoring.WORD] == sorted(Counter(w for t in tokens for w in [*t, None]).values())
    assert found[lm_scoring.SUBWORD] == sorted(Counter(i for t in ids for i in t).values())
    assert found[lm_scoring.PAIR] == sorted(Counter(p for t in ids for p in zip([units.end, *t], t)).values())


def test_windows_over_many_texts_score_as_over_one():
    draw = np.random.default_rng(0)
    model = attention.Attention(draw.integers(0, 9, (64, 64)))
    model.weights = draw.normal(scale=0.2, size=model.weights.shape).astype(np.float32)
    texts = [np.append(draw.integers(1, 64, n), 0) for n in (0, 1, 30, 31, 32, 55, 200)]
    apart = np.concatenate([model.log_probabilities(*attention.cut(t, 0)) for t in texts])
    joined = model.log_probabilities(*attention.cut(np.concatenate(texts), 0, [*map(len, texts)]))
    assert joined == pytest.approx(apart, abs=1e-5) and len(joined) == sum(map(len, texts))


@needs_tokenizers
def test_attention_learns_from_every_document(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "TASK_SUBWORDS", 20_000)  # several tasks, whose weights are averaged
    monkeypatch.setattr(lm_scoring, "LEAST_READ", 1)
    texts = [prose(i, 40) for i in range(3_200)]
    docs, ranks = table(spark, [*enumerate(texts)]).repartition(6), byte_bpe.read_ranks()
    units = lm_scoring.subwords(ranks)
    ids = [units.encode(t.encode().split()) for t in texts]
    classes = np.arange(units.end + 1) % 64
    model = attention.Attention(np.ones((64, 64)))
    windows = [np.concatenate(p) for p in zip(*(attention.cut(classes[i], classes[units.end]) for i in ids))]
    before = model.log_probabilities(*windows).mean()
    assert lm_scoring.learn(docs, sum(map(len, ids)), ranks, classes, model) == sum(map(len, ids))
    assert model.log_probabilities(*windows).mean() > before + 0.5


def test_attention_slopes_match_differences():
    draw = np.random.default_rng(0)
    model = attention.Attention(draw.integers(0, 9, (64, 64)))
    model.weights = draw.normal(scale=0.2, size=model.weights.shape).astype(np.float32)
    texts = [draw.integers(0, 64, n) for n in (1, 31, 32, 33, 100)]
    inputs, targets = (np.concatenate(p) for p in zip(*(attention.lesson(t, 0) for t in texts)))
    assert (targets >= 0).sum() == sum(map(len, texts))
    slope, at = model.gradient(inputs, targets), model.weights

    def loss(weights: np.ndarray) -> float:
        model.weights = weights
        return -model.log_probabilities(inputs, np.maximum(targets, 0), targets >= 0).mean(dtype=float)

    for name, part in model.named(np.arange(len(at))).items():
        step = np.zeros_like(at)
        step[part.ravel()] = slope[part.ravel()] / np.linalg.norm(slope[part.ravel()]) * 0.02
        assert (loss(at + step) - loss(at - step)) / 2 == pytest.approx(float(slope @ step), rel=0.02), name


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert substring_dedup.remove_repeated_passages(none).count() == 0
    assert simhash.near_duplicate_groups(none).count() == 0
    assert license_scan.scan_licenses(none).count() == 0
    assert decontamination.find_leaks(none, spark.createDataFrame([(1, "a b c d")], "item_id long, text string")).count() == 0
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score(none, toxicity.train(none, labels)).count() == 0


@needs_tokenizers
def test_pipeline_stages_keep_rows_with_null_and_repeated_ids(spark, tmp_path):
    """Made-up toxic texts go, of near copies one stays, and what shares an id with neither is untouched."""
    harmful = "grukkel snarv blotz"
    rows = [(i, prose(i, 40) + (f". {harmful} {harmful}." if i % 5 == 0 else ".")) for i in range(400)]
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, prose(900, 30))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean, leaked = prose(500, 60), "before " + prose(900, 30) + " after " + prose(901, 50)
    rows += [(None, clean), (None, prose(501, 60)), (1_000, prose(502, 60)), (1_000, prose(502, 60)), (1_001, prose(502, 60)), (1_002, None), (1_003, leaked)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, str(tmp_path))
        assert left.columns == docs.columns, name
    found = [(r.doc_id, r.text) for r in left.collect()]
    assert {(None, clean), (None, prose(501, 60))} <= {*found}
    assert (1_000, prose(502, 60)) in found and 1_001 not in {i for i, _ in found} and 1_003 not in {i for i, _ in found}
    assert not any(harmful in (t or "") for _, t in found)
    assert sum(i is not None and i < 400 for i, _ in found) >= 310
    tokens = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len(tokens) == len(found)
    assert {r.text_sha256 for r in tokens} == {hashlib.sha256((t or "").encode()).hexdigest() for _, t in found}
