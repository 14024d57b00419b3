"""SimHash near-duplicates against hashing and comparing everything in plain Python."""

import random
import re

import xxhash

from geovisits.llm import simhash

SCHEMA = "doc_id long, text string, fingerprint int"


def _fingerprint(text, k=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(prints, limit):
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= limit and label[j] < label[i]:
                    label[i] = label[j]
                    changed = True
    return label


def test_documents_match_brute_force(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}É" for i in range(400)]
    texts = [None, "", " \t\n", "One", "ONE", "a b c", "a b c d", "a  b\tc\nd"]
    for _ in range(25):
        words = rng.choices(vocabulary, k=rng.choice([3, 60, 400]))
        texts.append(" ".join(words))
        for _ in range(3):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append("\n".join(words).upper() if rng.random() < 0.3 else " ".join(words))
    texts.append("long " * 60_000)
    rows = [(i * 7, t, 1) for i, t in enumerate(texts)]
    got = simhash.near_duplicates(spark.createDataFrame(rows[::-1], SCHEMA)).collect()
    prints = {i: _fingerprint(t) for i, t, _ in rows}
    assert {r.doc_id: r.fingerprint for r in got} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {r.doc_id: r.component_id for r in got} == _components(prints, 4)


def test_every_close_pair_of_fingerprints_is_connected(spark):
    rng = random.Random(9)
    prints = {}
    for i in range(0, 240, 4):
        prints[i] = rng.getrandbits(64)
        for j in range(1, 4):
            flips = rng.sample(range(64), rng.randint(1, 6))
            prints[i + j] = prints[i] ^ sum(1 << b for b in flips)
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in prints.items()]
    for limit in (0, 1, 4, 7):
        links = simhash.close_fingerprints(spark.createDataFrame(rows, "node long, bits long"), limit).collect()
        label = {i: i for i in prints}
        for _ in prints:
            for a, b in links:
                label[a] = label[b] = min(label[a], label[b])
        assert label == _components(prints, limit)


def test_no_documents_repeated_rows_and_null_ids(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(5, "same text here", 0), (5, "same text here", 0), (None, "same text here", 0), (None, None, 0)]
    got = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(((r.doc_id, r.component_id) for r in got), key=str) == [(5, 5), (5, 5), (None, 5), (None, None)]
