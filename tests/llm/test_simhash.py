import random
from itertools import combinations

import xxhash

from clicktrail.llm.components import components
from clicktrail.llm.simhash import fingerprint_of, linked_fingerprints, near_duplicates


def plain_groups(nodes, links):
    """Smallest member of each node's component, by repeated relabelling."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").replace("\n", " ").split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_components_of_paths_stars_and_rings(spark):
    pick = random.Random(3)
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(50, 60), (60, 50), (7, 7)]
    links += [(pick.randrange(200, 300), pick.randrange(200, 300)) for _ in range(70)]
    pick.shuffle(links)
    expected = plain_groups({n for p in links for n in p}, links)
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {n: c for n, c in expected.items() if n != c}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_links_are_all_pairs_within_three_bits_and_come_once(spark):
    pick = random.Random(4)
    prints = {0, 2**64 - 1}
    for _ in range(40):
        base = pick.getrandbits(64)
        prints |= {base}
        for _ in range(6):
            prints.add(base ^ sum(1 << b for b in pick.sample(range(64), pick.randint(1, 5))))
    signed = [(i, p - 2**64 if p >> 63 else p) for i, p in enumerate(sorted(prints))]
    by_node = dict(enumerate(sorted(prints)))
    rows = spark.createDataFrame(signed, "node long, fingerprint long")
    for bits in (0, 1, 3):
        found = [tuple(sorted((r.a, r.b))) for r in linked_fingerprints(rows, bits).collect()]
        near = [p for p in combinations(by_node, 2) if (by_node[p[0]] ^ by_node[p[1]]).bit_count() <= bits]
        assert sorted(found) == sorted(near)


def test_groups_equal_brute_force_over_odd_rows(spark):
    pick = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    base = pick.choices(words, k=400)
    texts = [None, "", "  \n ", "One two", "one TWO", "É a b", "é a b", " ".join(base), " ".join(base)]
    for _ in range(12):
        changed = list(base)
        changed[pick.randrange(400)] = "other"
        texts.append(" ".join(changed))
    texts += [" ".join(pick.choices(words, k=50)) for _ in range(20)]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    assert prints == {i: fingerprint_of(t, 3) for i, t, _ in rows}
    near = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 3]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    found = near_duplicates(docs, 3, 3).collect()
    assert {r.doc_id: r.component_id for r in found} == plain_groups(prints, near)
    assert near_duplicates(docs.limit(0), 3, 3).count() == 0


def test_missing_and_repeated_ids(spark):
    rows = [(None, "a b c d"), (4, "a b c d"), (4, "a b c d"), (None, "only here is this text")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 3).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in found) == [
        ("4", "4"), ("4", "4"), ("None", "4"), ("None", "None"),
    ]
