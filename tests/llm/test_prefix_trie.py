"""The trie of conversation openings against a dictionary of all openings."""

import hashlib
import random
from collections import defaultdict

import numpy as np

from roofline.llm import prefix_trie as P


def direct(conversations):
    """Every node by its opening, from ``{conv_id: [(role, text), ...]}``."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    out = []
    for opening, ids in members.items():
        below = [o for o in members if o[:len(opening)] == opening]
        children = [o for o in below if len(o) == len(opening) + 1]
        leaves = [o for o in below if not any(len(x) == len(o) + 1 and x[:len(o)] == o for x in below)]
        saved = sum((len(members[o]) - 1) * len(o[-1][1].encode()) for o in below if o)
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(opening))
        out.append((min(ids), len(opening), min(members[opening[:-1]]) if opening else None, len(ids), len(children), len(leaves), saved,
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def test_closing_parentheses():
    rng = random.Random(1)
    signs, depth = [1], 1
    while depth:
        step = 1 if len(signs) < 30_000 and (depth == 1 or rng.random() < 0.52) else -1
        signs.append(step)
        depth += step
    stack, want = [], {}
    for at, s in enumerate(signs):
        if s > 0:
            stack.append(at)
        else:
            want[stack.pop()] = at
    opens = np.flatnonzero(np.array(signs) > 0)
    assert P.find_close(np.cumsum(signs), opens).tolist() == [want[k] for k in opens.tolist()]


def test_equals_direct_version(spark):
    rng = random.Random(8)
    # made-up turns; many conversations share openings, a third are copies, some have no turns
    say = [("user", "hello"), ("user", ""), ("assistant", "grüß"), ("assistant", "fine"), ("", "ok"), ("user", "hello" * 50)]
    talks = {c: [rng.choice(say[:2 + c % 5]) for _ in range(c % 7)] for c in range(140)}
    talks |= {c: [say[0], say[2], say[3]] for c in range(140, 210)}
    talks[77] = [say[k % 3] for k in range(90)]
    rows = [(c, d if d else None, r or None, t or None, "x", 1) for c, turns in talks.items() for d, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, key string, depth int")
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    for block in (1, 40, P.BLOCK_TURNS):
        got = P.prefix_trie(turns.repartition(3), ids, block_turns=block)
        assert sorted((tuple(r) for r in got.collect()), key=str) == direct(talks)


def test_without_conversations(spark):
    none = spark.createDataFrame([(None, 1, "user", "lost")], "conv_id long, turn long, role string, text string")
    assert P.prefix_trie(none).count() == 0
