"""Scores against counting, for every row, the rows with a smaller value."""

import random

import pytest

from starloom.operators.scores import add_scores


@pytest.mark.parametrize("values", [
    [random.Random(3).randrange(50) for _ in range(500)], [7] * 300 + list(range(100)), [1], [2, 2], [3, 1, 2], []])
def test_scores_count_smaller_values(spark, values):
    scored = add_scores(spark.createDataFrame([(v,) for v in values], "v long"), {"v": "score"}).collect()
    assert sorted((r.v, r.score) for r in scored) == sorted(
        (v, 1 + 5 * sum(x < v for x in values) // len(values)) for v in values)
