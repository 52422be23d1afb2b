
import numpy as np

from daybook.llm.embeddings import embedding_links

SCHEMA = "vec_id bigint, embedding array<float>, label int, node string"


def test_links_equal_those_of_all_pairs(spark):
    rng = np.random.default_rng(4)
    rows = []
    for c in range(12):
        centre = rng.standard_normal(16)
        for spread in (0.02, 0.1, 0.15):
            rows += [(c % 3, centre + spread * rng.standard_normal(16)) for _ in range(8)]
    rows += [(5, rng.standard_normal(16)) for _ in range(60)]
    rows = [(i, [float(v) for v in np.float32(x)], label, "x") for i, (label, x) in enumerate(rows)]
    odd = [(900, None, 1, "x"), (901, [0.0] * 16, 1, "x"), (902, [float("nan")] * 16, 1, "x"), (903, [None] * 16, 1, "x"), (904, rows[0][1], None, "x"), (905, [], 1, "x"), (906, [float("inf")] + [1.0] * 15, 1, "x"), (907, [1.0, 2.0], 1, "x")]
    x = np.array([r[1] for r in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    linked = (x @ x.T >= 0.93) & (label[:, None] == label)
    root = np.arange(len(rows))
    for _ in rows:
        root = np.where(linked, root, len(rows)).min(axis=1)
    want = {i: (int(linked[i].sum()) - 1, int(root[i]), i == root[i]) for i in range(len(rows))} | {r[0]: (0, r[0], True) for r in odd}
    got = embedding_links(spark.createDataFrame(rows + odd, SCHEMA)).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == want
    assert 0 < sum(n for n, _, _ in want.values()) and len(got) == len(want)


def test_an_empty_table_gives_no_rows(spark):
    assert embedding_links(spark.createDataFrame([], SCHEMA)).count() == 0
