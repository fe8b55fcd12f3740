import hashlib
from collections import Counter, defaultdict

from wardlens.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, a string"

# Made-up chat turns: shared openings, a repeated turn number, nulls, an empty text and a conversation inside another.
TURNS = [
    *[(c, t, "user" if t % 2 else "system", f"opening {t}") for c in range(1, 9) for t in range(c)],
    (20, None, "user", "first"), (20, 0, None, None), (20, 1, "user", "é" * 300),
    (21, 3, "user", "first"), (21, 5, "", ""),
    (22, 1, "user", "twice"), (22, 1, "user", "twice"),
    (9000, 0, "system", "opening 0"), (-5, 0, "system", "opening 0"), (None, 0, "user", "nobody's"),
]


def by_hand(turns, silent):
    paths = defaultdict(list)
    for c, t, role, text in turns:
        if c is not None:
            paths[c].append((t is not None, t or 0, role or "", text or ""))
    paths = {c: tuple(x[2:] for x in sorted(p)) for c, p in paths.items()} | {c: () for c in silent}
    members = defaultdict(list)
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, m in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(m) - 1) * len(node[-1][1].encode()) if node else 0
    return sorted((min(m), len(node), min(members[node[:-1]]) if node else None, len(m), children[node], leaves[node], saved[node],
                   hashlib.sha256(",".join(str(c) for c in sorted(m) if len(paths[c]) == len(node)).encode()).hexdigest())
                  for node, m in members.items())


def test_nodes_match_a_trie_built_by_hand(spark):
    turns = spark.createDataFrame([(*t, "clash", "clash") for t in TURNS], SCHEMA)
    silent = spark.createDataFrame([(c,) for c in (3, 40, 41, None)], "conv_id long")
    got = trie.trie_nodes(trie.prefix_trie(turns, silent)).collect()
    assert sorted(map(tuple, got)) == by_hand(TURNS, [40, 41])
    alone = trie.trie_nodes(trie.prefix_trie(turns)).collect()
    assert sorted(map(tuple, alone)) == by_hand(TURNS, [])


def test_long_lists_of_ends_come_in_parts(spark):
    turns = spark.range(0, 10_000).selectExpr("id AS conv_id", "0L AS turn", "'user' AS role", "'same' AS text")
    built = trie.prefix_trie(turns)
    assert built.ends.count() == 3
    ends = hashlib.sha256(",".join(map(str, range(10_000))).encode()).hexdigest()
    assert sorted(map(tuple, trie.trie_nodes(built).collect())) == [
        (0, 0, None, 10_000, 1, 1, 9_999 * 4, hashlib.sha256(b"").hexdigest()), (0, 1, 0, 10_000, 0, 1, 9_999 * 4, ends)]


def test_no_conversations_give_no_nodes(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert trie.trie_nodes(trie.prefix_trie(turns, turns.select("conv_id"))).count() == 0
