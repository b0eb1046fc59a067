"""Tests for identity clustering against brute-force pairwise matching. All patients are synthetic."""

import random
from collections import Counter
from itertools import combinations

from carelake.quality.identity import patient_identity_clusters
from tests.brute_force import components, edit_distance
from tests.compare import assert_same_rows
from tests.rows import exclusion_entry, patient


def is_same_person(left: dict, right: dict) -> bool:
    left_fields, right_fields = (
        [
            (row[field] or "").strip(" ").lower()
            for field in ("first_name", "last_name", "city")
        ]
        for row in (left, right)
    )
    return (
        all(left_fields + right_fields)
        and left_fields[1:] == right_fields[1:]
        and abs(left["age"] - right["age"]) <= 1
        and edit_distance(left_fields[0], right_fields[0]) <= 1
    )


def test_clusters_match_brute_force_pairwise_comparison(spark, tables):
    rng = random.Random(3)
    valid_patients = [
        patient(
            f"P{rng.randrange(900):03}",
            first_name="".join(rng.choices("aAbé\U0001f600 ", k=rng.randrange(5))),
            last_name=rng.choice(["Velo", " VELO ", "Vélo", "  "]),
            city=rng.choice(["Kest", "KEST", "Kest", "Dorn", None]),
            age=rng.randrange(30, 42),
        )
        for _ in range(500)
    ]
    invalid_patients = [
        patient("", first_name="a"),
        patient("OLD", age=121),
        patient("X", last_name=None),
    ]
    edges = [
        (left["patient_id"], right["patient_id"])
        for left, right in combinations(valid_patients, 2)
        if is_same_person(left, right)
    ]
    roots = components([row["patient_id"] for row in valid_patients], edges)
    cluster_sizes = Counter(roots.values())
    assert 5 < max(cluster_sizes.values()) < len(roots) / 2

    data_dir = tables(
        patients=valid_patients + valid_patients[:50] + invalid_patients,
        problem_list=[exclusion_entry(edges[0][0])],
    )
    assert_same_rows(
        patient_identity_clusters(spark, data_dir),
        [(patient_id, root, cluster_sizes[root]) for patient_id, root in roots.items()],
    )


def test_many_ids_sharing_placeholder_identity_form_one_cluster(spark, tables):
    placeholder_patients = [patient(f"P{n:05}", age=40 + n % 2) for n in range(30_000)]
    transposed_name_patient = patient("SWAPPED", first_name="Naa")
    clusters_df = patient_identity_clusters(
        spark, tables(patients=[*placeholder_patients, transposed_name_patient])
    )
    assert_same_rows(
        clusters_df.groupBy("cluster_id", "cluster_size").count(),
        [("P00000", 30_000, 30_000), ("SWAPPED", 1, 1)],
    )
