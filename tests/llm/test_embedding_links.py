"""Links between near-duplicate vectors, on vectors with known pairs."""

import numpy as np
import pandas as pd

from daybook.llm.embeddings import embedding_links


def paired(rng, singles: int, pairs: int, cosine: float = 0.935) -> np.ndarray:
    """Random directions; the last ``2 * pairs`` rows hold pairs at the given cosine, side by side."""
    x = rng.standard_normal((singles + 2 * pairs, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    a, b = x[singles::2], x[singles + 1 :: 2]
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b *= np.sqrt(1 - cosine**2) / np.linalg.norm(b, axis=1, keepdims=True)
    b += cosine * a
    return x


def linked(spark, labels: dict[str, np.ndarray]) -> pd.DataFrame:
    rows = pd.concat([pd.DataFrame({"embedding": x.tolist(), "label": label}) for label, x in labels.items()], ignore_index=True)
    table = spark.createDataFrame(rows.rename_axis("vec_id").reset_index(), "vec_id bigint, embedding array<double>, label string")
    return embedding_links(table).toPandas().sort_values("vec_id").assign(label=rows["label"].to_numpy())


def test_small_labels_keep_their_links_beside_a_large_one(spark):
    rng = np.random.default_rng(3)
    small = {f"small {i}": paired(rng, 0, 10) for i in range(20)}
    found = linked(spark, {"large": paired(rng, 20_000, 0)} | small)
    assert (found["n_links"] == (found["label"] != "large")).all()


def test_rare_links_of_a_large_label_are_all_found(spark):
    found = linked(spark, {"large": paired(np.random.default_rng(4), 30_000, 150)})
    assert (found["n_links"] == (found["vec_id"] >= 30_000)).all()


def test_vectors_with_a_common_direction(spark):
    rng = np.random.default_rng(5)
    x = np.float64([12.0] + [0.0] * 63) + rng.standard_normal((6000, 64))
    x[3000:3400] = x[:400] + 0.2 * rng.standard_normal((400, 64))
    x[3400:3600] = x[7] + 0.1 * rng.standard_normal((200, 64))
    threshold = 0.98
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    want = (unit @ unit.T >= threshold).sum(axis=1) - 1
    table = spark.createDataFrame(pd.DataFrame({"vec_id": range(6000), "embedding": x.tolist(), "label": "one"}), "vec_id bigint, embedding array<double>, label string")
    found = embedding_links(table, threshold).toPandas().sort_values("vec_id")
    assert (found["n_links"].to_numpy() == want).all() and 400 < (want > 0).sum() < 3000
