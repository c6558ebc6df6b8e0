"""Results of whole queries over small made-up tables, against plain loops."""

import hashlib
import random
import re

import pytest
import xxhash

from visitlens.llm import decontamination, mixing, simhash_dedup, substring_dedup, suffix_dedup

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Folder, documents and benchmark items; texts share passages, some are null, empty or repeated."""
    rng = random.Random(12)
    prose = lambda n: " ".join(rng.choice("alpha Beta gamma délta EPS zeta eta theta".split()) + str(rng.randint(0, 40)) for _ in range(n))
    items = [(i, prose(n)) for i, n in enumerate([14, 25, 3, 11])] + [(10, "Alpha"), (11, None)]
    docs = [(i, prose(rng.randint(1, 60)), rng.choice(["a", "b", None])) for i in range(1, 80)]
    shared = prose(50)
    docs += [(100 + i, f"{prose(20)} {items[i % 4][1].upper()}, {prose(9)} {shared}", "b") for i in range(8)]
    docs += [(200, None, "a"), (201, "", "a"), (202, " \t\n", None), (203, docs[0][1], "c"), (204, docs[0][1] + " end", "c")]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(docs, "doc_id long, text string, source string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, docs, items


def test_benchmark_overlap(spark, tables):
    folder, docs, items = tables
    got = {r.doc_id: r for r in decontamination.benchmark_overlap(spark, folder).collect()}
    words = lambda text: re.findall(rb"[0-9a-z\x80-\xff]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    assert len(got) == len(docs)
    for doc_id, text, _ in docs:
        own, hit, found = words(text), set(), set()
        for item, body in items:
            body = words(body)
            size = min(10, len(body))
            wanted = {tuple(body[i : i + size]) for i in range(len(body) - size + 1)} if size else set()
            for i in range(len(own) - size + 1):
                if tuple(own[i : i + size]) in wanted:
                    hit |= set(range(i, i + size))
                    found.add(str(item))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert tuple(got[doc_id]) == (doc_id, len(own), len(hit), len(found), digest, bool(hit))


def test_near_duplicates(spark, tables):
    folder, docs, _ = tables
    prints = {}
    for doc_id, text, _ in docs:
        own = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(own[i : i + 3]) for i in range(max(1, len(own) - 2))] if own else []
        hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
        prints[doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_dedup.near_duplicates(spark, folder).collect()}
    assert got == {i: (f"{p:016x}", group[i]) for i, p in prints.items()}


def test_repeated_passages(spark, tables):
    folder, docs, _ = tables
    for query, window, split, glue in ((suffix_dedup.repeated_bytes, 200, lambda b: [b[i : i + 1] for i in range(len(b))], b""), (substring_dedup.repeated_words, 35, bytes.split, b" ")):
        parts = {i: split((t or "").encode()) for i, t, _ in docs}
        starts: dict = {}
        for i, own in parts.items():
            for at in range(len(own) - window + 1):
                starts.setdefault(tuple(own[at : at + window]), []).append((i, at))
        gone = {(i, at + k) for places in starts.values() if len(places) > 1 for i, at in places for k in range(window)}
        assert gone
        rows = {r.doc_id: r for r in query(spark, folder).collect()}
        for i, own in parts.items():
            kept = [x for at, x in enumerate(own) if (i, at) not in gone]
            assert (rows[i][1], rows[i].n_removed) == (len(own), len(own) - len(kept)), i
            assert rows[i].kept_sha256 == hashlib.sha256(glue.join(kept)).hexdigest(), i


def test_source_mix(spark, tables):
    folder, docs, _ = tables
    rows = mixing.source_mix(spark, folder).toPandas().set_index("doc_id")
    sizes = {i: len(WORD.findall(t or "")) for i, t, _ in docs}
    own = {s: sum(sizes[i] for i, _, of in docs if of == s) for s in ("a", "b", "c", None)}
    targets = dict(zip(own, mixing.source_targets(list(own.values())), strict=True))
    assert rows["size"].to_dict() == sizes
    for doc_id, _, source in docs:
        row = rows.loc[doc_id]
        assert (row.source_size, row.target) == (own[source], pytest.approx(targets[source]))
        assert row.taken <= 3 * row["size"] and (row.taken == 0 or row.taken % row["size"] == 0)
    for source, target in targets.items():
        assert abs(rows.taken[[i for i, _, of in docs if of == source]].sum() - target) <= max(sizes.values())
