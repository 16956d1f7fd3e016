import random
from itertools import pairwise

import pytest

from acequia.operators import proximity, similarity
from acequia.operators.graph import connected_components
from acequia.operators.similarity import find_similar_pairs, match_to_vocabulary
from acequia.plans import matching, samples_sql
from acequia.runtime import create_literal_df
from tests import brute_force
from tests.support import assert_rows_equal, connect_duckdb, load, collect_rows

NAME_AND_LOCATION_COLUMNS = (
    "departamento_prestacion",
    "municipio_prestacion",
    "nombre",
)


def to_cluster_sets(labelled_df):
    groups = brute_force.group_by(collect_rows(labelled_df), lambda row: row[1])
    return {frozenset(member for member, _ in group) for group in groups.values()}


def load_registrations(data_dir):
    sources = {"csv": "stg_old", "api": "stg_api"}
    return {
        (source, row["seq"]): row
        for source, name in sources.items()
        for row in load(data_dir, name).to_pylist()
    }


def test_connected_components_of_chain_star_and_cycles(spark, either_size):
    edges = [
        *pairwise(range(60)),
        *[(100, leaf) for leaf in range(101, 150)],
        (200, 200),
        (301, 300),
        (300, 301),
    ]
    components = to_cluster_sets(
        connected_components(create_literal_df(spark, edges, "a bigint, b bigint"))
    )
    assert components == {
        frozenset(nodes) for nodes in (range(60), range(100, 150), [200], [300, 301])
    }


@pytest.mark.parametrize("witnesses", [1, 16])
def test_point_clusters_match_brute_force(spark, monkeypatch, witnesses):
    monkeypatch.setattr(proximity, "WITNESSES", witnesses)
    rng = random.Random(2)
    # Dense clusters separated by roughly the distance threshold, plus scattered points near a pole and the antimeridian.
    centres = [
        (4 + 0.00116 * row, -74 + 0.00118 * col) for row in range(4) for col in range(4)
    ]
    points = [
        (lat + rng.random() * 3e-4, lon + rng.random() * 3e-4)
        for lat, lon in centres
        for _ in range(25)
    ]
    points += [
        (89.996 + rng.random() * 0.004, rng.uniform(-180, 180)) for _ in range(40)
    ]
    points += [
        (rng.random() * 0.005, rng.choice([-1, 1]) * (180 - rng.random() * 0.003))
        for _ in range(40)
    ]
    points += points[:3]
    points_df = create_literal_df(
        spark,
        [(point_id, *point) for point_id, point in enumerate(points)],
        "id int, lat double, lon double",
    )
    expected = brute_force.components(
        range(len(points)),
        lambda a, b: brute_force.haversine_metres(points[a], points[b]) <= 100,
    )
    assert 1 < len({expected[point_id] for point_id in range(400)}) < 16
    clustered_df = proximity.cluster_points(points_df, "id", "lat", "lon", 100)
    assert to_cluster_sets(clustered_df.select("id", "cluster")) == set(
        expected.values()
    )


def generate_random_words(rng, count, max_length):
    return [
        "".join(rng.choices("ABÑ💧", k=rng.randint(0, max_length)))
        for _ in range(count)
    ]


def test_similar_pairs_match_brute_force(spark, either_size):
    rng = random.Random(4)
    texts = [
        f"AGUAS DE {word} S.A." for word in generate_random_words(rng, 120, 7)
    ] + generate_random_words(rng, 60, 5)
    texts += ["XAGUAS DE AB S.A", "GUAS DE AB S.A.X", "AGUAS DE AB S.A."]
    rows = [
        (group, text)
        for group, members in {1: texts, 2: texts[::5], None: texts}.items()
        for text in members
    ]
    expected = [(1, *pair) for pair in brute_force.close_pairs(texts, 2)]
    expected += [(2, *pair) for pair in brute_force.close_pairs(texts[::5], 2)]
    assert_rows_equal(
        find_similar_pairs(
            create_literal_df(spark, rows, "place int, name string"), ["place"], "name"
        ),
        expected,
    )


def test_block_size_is_bounded_for_names_differing_only_by_numeric_suffix(
    spark, monkeypatch
):
    monkeypatch.setattr(similarity, "MAX_BLOCK_TEXTS", 30)
    names = [f"JUNTA {code:02d}" for code in range(80)] + ["JUNTA 7", "JUNTA 123"]
    names_df = create_literal_df(
        spark, [(1, name) for name in names], "place int, text string"
    )
    blocks_df = similarity.bounded_blocks(names_df, ["place"], 2)
    assert blocks_df.groupBy("block").count().filter("count > 30").isEmpty()
    monkeypatch.setattr(similarity, "bounded_blocks", lambda *args: blocks_df)
    assert_rows_equal(
        find_similar_pairs(names_df, ["place"], "text"),
        [(1, *pair) for pair in brute_force.close_pairs(names, 2)],
    )


def test_vocabulary_lookup_matches_brute_force(spark):
    rng = random.Random(6)
    texts = set(generate_random_words(rng, 150, 11))
    vocabulary = set(generate_random_words(rng, 40, 11))
    expected = [
        (text, word, distance)
        for text in texts
        for word in vocabulary
        if (distance := brute_force.edits(text, word)) <= 3
    ]
    input_dfs = (
        create_literal_df(spark, [(text,) for text in values], "text string")
        for values in (texts, vocabulary)
    )
    assert_rows_equal(match_to_vocabulary(*input_dfs, max_edits=3), expected)


@pytest.mark.parametrize("folder", ["tables", "odd_tables"])
def test_similar_provider_names_match_brute_force(spark, request, folder):
    folder = request.getfixturevalue(folder)
    name_keys = {
        tuple(brute_force.fold(row[column]) for column in NAME_AND_LOCATION_COLUMNS)
        for row in load_registrations(folder).values()
    }
    expected = [
        (*location, *pair)
        for location, rows in brute_force.group_by(
            filter(all, name_keys), lambda row: row[:2]
        ).items()
        for pair in brute_force.close_pairs([row[2] for row in rows], 2)
    ]
    assert_rows_equal(matching.similar_provider_names(spark, folder), expected)


def test_provider_clusters_match_brute_force(spark, odd_tables):
    def get_match_keys(row):
        nit, email = ((row.get(column) or "").strip(" ") for column in ("nit", "email"))
        name_key = tuple(
            brute_force.fold(row[column]) for column in NAME_AND_LOCATION_COLUMNS
        )
        return nit, "@" in email and email.lower(), all(name_key) and name_key

    match_keys = {
        node: get_match_keys(row)
        for node, row in load_registrations(odd_tables).items()
    }
    clusters = brute_force.components(
        match_keys,
        lambda a, b: any(x and x == y for x, y in zip(match_keys[a], match_keys[b])),
    )
    expected = [
        (
            *node,
            *min(members, key=lambda member: (member[0] != "csv", member[1])),
            len(members),
        )
        for node, members in clusters.items()
    ]
    assert_rows_equal(matching.provider_identity_clusters(spark, odd_tables), expected)


@pytest.mark.parametrize("folder", ["tables", "odd_tables"])
def test_monitoring_site_clusters_match_brute_force(spark, request, folder):
    folder = request.getfixturevalue(folder)
    in_country_clause = (
        f"FROM ({samples_sql.PARSED_SAMPLES}) WHERE {samples_sql.IS_IN_COUNTRY}"
    )
    locations = (
        connect_duckdb(folder)
        .sql(
            f"SELECT min(seq), latitud, longitud, count(*) {in_country_clause} GROUP BY ALL"
        )
        .fetchall()
    )
    sites = brute_force.components(
        locations, lambda a, b: brute_force.haversine_metres(a[1:3], b[1:3]) <= 100
    )
    expected = [
        (*location, min(members)[0], len(members))
        for location, members in sites.items()
    ]
    assert_rows_equal(matching.monitoring_site_clusters(spark, folder), expected)
