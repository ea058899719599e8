"""Tests for genotypes and their ancestry against a brute-force pairwise comparison."""

import random
from collections import defaultdict

import pytest

from seqlake.queries.lineages import trace_genotypes
from tests.support import assert_same_rows, read_table, write_tables


@pytest.fixture
def tangled_dir(tmp_path):
    """Write members with few lineages per segment and few years to force ties; some strains are invalid."""
    rng, rows = random.Random(13), []
    for strain in range(300):
        year = rng.choice([None, *range(2000, 2006)])
        for segment in [
            *range(1 + (strain % 29 == 0), 9),
            *rng.sample(range(1, 9), strain % 2),
        ]:
            lineage = f"S_{segment}_{int(rng.paretovariate(1.5))}"
            member = {"strain": f"s{strain}", "segment": segment, "lineage_id": lineage}
            rows.append({**member, "collection_year": rng.choice([year, None])})
    return write_tables(tmp_path, {"lineage_members": rows})


def reference_genotypes(members):
    rows_by_strain = defaultdict(list)
    rows_by_genotype = defaultdict(list)
    for row in members:
        rows_by_strain[row["strain"]].append(row)
    for rows in rows_by_strain.values():
        segments, lineages = zip(
            *sorted({(row["segment"], row["lineage_id"]) for row in rows})
        )
        if segments == tuple(range(1, 9)):
            rows_by_genotype[lineages] += rows
    for lineages, rows in rows_by_genotype.items():
        strains = {row["strain"] for row in rows}
        years = {row["collection_year"] for row in rows}
        yield min(strains), list(lineages), len(strains), min(
            years - {None}, default=None
        )


@pytest.mark.parametrize("tables", ["tangled_dir", "medium_dir"])
def test_parent_is_nearest_earlier_genotype(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = []
    genotypes = list(reference_genotypes(read_table(data_dir, "lineage_members")))
    for name, lineages, strain_count, year in genotypes:
        candidates = [
            other for other in genotypes if year and other[3] and other[3] < year
        ]
        segment_diffs = (
            [n + 1 for n in range(8) if other[1][n] != lineages[n]]
            for other in candidates
        )
        ranked = (
            (len(diff), other[3], other[0], diff)
            for diff, other in zip(segment_diffs, candidates)
        )
        distance, _, parent, changed = min(ranked, default=(8, 0, None, []))
        reassorted = [
            n
            for n in changed
            if any(lineages[n - 1] in other[1] for other in candidates)
        ]
        ancestry = (parent, changed, reassorted) if distance < 8 else (None, None, None)
        expected.append((name, lineages, strain_count, year, *ancestry))
    assert any(row[-1] for row in expected)
    assert_same_rows(trace_genotypes(spark, data_dir), expected)
