"""How many like fingerprints meet in a band; all texts are made up for the tests."""

import itertools
import random

from streamtally.llm import fingerprints


def test_like_fingerprints_get_one_group(spark):
    draw = random.Random(11)
    word = lambda: "".join(draw.choices("abcdefghilmnoprstu", k=draw.randint(2, 8)))
    texts = {}
    for _ in range(60):
        words = [word() for _ in range(draw.choice([40, 90, 200, 600]))]
        for copy in range(4):
            changed = list(words)
            for _ in range(draw.randint(0, 3)):  # edits anywhere, the beginning included
                at = draw.choice([0, draw.randrange(len(words))])
                changed[at] = word()
            texts[len(texts)] = " ".join(changed)
    prints = dict(zip(texts, fingerprints.fingerprints(list(texts.values()))))
    like = [(a, b) for a, b in itertools.combinations(texts, 2)
            if fingerprints.likeness(prints[a], prints[b]) >= fingerprints.LIKE]
    table = spark.createDataFrame([(i, p.hex()) for i, p in prints.items()], "doc_id long, fingerprint string")
    group = {r.doc_id: r.near_id for r in fingerprints.with_near_group(table).collect()}
    assert len(like) > 100
    assert sum(group[a] == group[b] for a, b in like) >= 0.9 * len(like)
