"""Small test graphs: the hand-drawn shapes and seeded random multigraphs."""

import random

GOLDEN = {
    "star": [(1, 2), (1, 3), (1, 4), (1, 5)],
    "cascade": [(2, 1), (3, 1), (5, 3), (6, 3), (4, 2)],
    "mutual": [(2, 1), (3, 1), (4, 2), (5, 3), (6, 3), (6, 4), (4, 6)],
    "messy": [(1, 2), (1, 2), (2, 1), (2, 3), (3, 1), (3, 3), (3, 4), (8, 9)],
}


def random_multigraph(seed: int, n: int = 14, m: int = 40):
    """Repeats, self-loops, mutual pairs and a hub, as in real follower data."""
    rnd = random.Random(seed)
    edges = []
    for _ in range(m):
        s = rnd.randrange(n)
        t = 0 if rnd.random() < 0.3 else rnd.randrange(n)
        edges.append((s, t))
    edges += edges[: m // 8]
    edges.append((n - 1, n - 1))
    edges.append((n + 5, n + 6))
    return edges


def edges_df(spark, edges):
    return spark.createDataFrame(edges, "src long, dst long")
