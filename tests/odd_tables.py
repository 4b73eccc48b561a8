"""A full set of small input tables, made up for the tests and crammed with awkward rows."""

import random
from itertools import count
from pathlib import Path

from flatmarket import schemas
from tests.support import NAN, make_feed_record, make_sale, make_station, write_rows

SALE_HEADER = ",".join(schemas.SALE)

_EDGE_CASE_VALUES = {
    "date_mutation": [
        "2023-02-30",
        "07/03/2022",
        "2022-3-7",
        " 2022-03-07",
        "2022-03-07\n",
        "2022-03-07T10:00",
        "",
    ],
    "nature_mutation": ["vente", "Vente ", "Echange"],
    "type_local": [None, "appartement", "Maison"],
    "valeur_fonciere": [None, NAN, 0.0, 1.0, 9e7, -5.0],
    "adresse_nom_voie": [
        None,
        "",
        'RUE "DITE", BÂT. B',
        "ÉCOLE",
        "ÉCOLE",
        "\U0001f3e0",
        "Ａ",
    ],
    "code_postal": [None, 1000, 99999],
    "surface_reelle_bati": [None, NAN, 0.0, 9.0, 9.01, 40.0, 80.0, 80.01],
    "nombre_pieces_principales": [None, NAN, 0.0],
    "longitude": [None, NAN, 48.85, -177.65],
    "latitude": [None, NAN, 2.35, -48.85],
}


def _make_random_sale(rng: random.Random) -> dict:
    district = rng.choice([0, 0, 1, 2, 3, 4, 5, 6])
    surface = float(rng.randint(15, 110))
    row = {
        "date_mutation": f"{rng.choice([2021, 2022])}-{rng.randint(1, 4):02}-{rng.choice([3, 17]):02}",
        "code_postal": 75001 + district,
        "surface_reelle_bati": surface,
        "nombre_pieces_principales": surface // 22 + 1,
        "valeur_fonciere": surface * (8000 + 700 * district + rng.randint(0, 1500)),
        "longitude": 2.3 + 0.0131 * district + 0.0007 * rng.randint(0, 4),
        "latitude": 48.85 + 0.0011 * rng.randint(0, 5),
    }
    if rng.random() < 0.3:
        column = rng.choice(list(_EDGE_CASE_VALUES))
        row[column] = rng.choice(_EDGE_CASE_VALUES[column])
    return row


def _make_register(rng: random.Random) -> list[dict]:
    rows = [
        make_sale(id_mutation=f"2022-{rng.randint(1, 300)}", **_make_random_sale(rng))
        for _ in range(600)
    ]
    # A third of all rows are duplicates of one sale, and they span the train/test split boundary.
    rows += [make_sale(id_mutation="2022-9", date_mutation="2022-04-17")] * 300
    rows += [make_sale(code_postal=75090, valeur_fonciere=None)] * 2
    rows += [
        make_sale(code_postal=75091, date_mutation="2023-01-02", longitude=2.5),
        make_sale(longitude=2.2),
    ]
    return rows


def _make_feed(rng: random.Random) -> list[dict]:
    rows = [
        make_feed_record(
            i,
            f"2022-{rng.randint(270, 330)}",
            rng.randint(1, 3),
            **_make_random_sale(rng),
        )
        for i in range(200)
    ]
    rows += [
        make_feed_record(200, "2022-9", 5, type_local="Maison"),
        make_feed_record(201, "2024-1", 5, date_mutation="2024-06-01"),
    ]
    return rows + rng.sample(rows, 40)


def _make_stations() -> list[dict]:
    rows = [
        make_station(
            f"Halte {i}", str(i % 3 + 1), 2.3 + 0.0117 * i, 48.851 + 0.0009 * (i % 4)
        )
        for i in range(8)
    ]
    return rows + [
        *[
            make_station("Croisement", line, 2.3501, 48.8502)
            for line in ("2", "11", "11", "9bis")
        ],
        make_station("croisement", "4", 2.3501, 48.8502),
        make_station(
            "Halte 1", "7", 2.38, 48.856, commune_nom="Parisot", commune_code_insee=None
        ),
        make_station("Terminus ouest", "12", 2.2, 48.85),
        make_station("Terminus est", "14", 2.5, 48.85),
        make_station("Nulle part", "1", None, 48.85),
        make_station("Ailleurs", "1", 2.35, NAN),
        *[
            make_station("Banlieue", "5", 2.35, 48.85, commune_nom=town)
            for town in (None, "paris", " Paris", "Lyon")
        ],
    ]


def _make_file_lines(files: dict[str, list[str | None]]) -> list[dict]:
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for file_name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
        if text is not None
    ]


def _sale_files() -> list[dict]:
    format_line = "2022-1,2022-03-07,Vente,{},{},{},Appartement,50,2,2.35,48.85".format
    # The malformed lines are intentional, synthetic test cases.
    return _make_file_lines(
        {
            "quotes.csv": [
                SALE_HEADER,
                *[
                    format_line(5, text, 1)
                    for text in ('"A, ""B"""', 'A"B', '"A"B"', '""', '"A', " A ")
                ],
            ],
            "numbers.csv": [
                SALE_HEADER,
                *[
                    format_line(price, "A", 1)
                    for price in (
                        "",
                        '"7.5"',
                        "-0.0",
                        "1e5",
                        "5.",
                        ".5",
                        "+5",
                        " 5",
                        "NaN",
                        "٥",
                        "9" * 400,
                    )
                ],
                *[
                    format_line(5, "A", code)
                    for code in (
                        "1.0",
                        "007",
                        "9223372036854775807",
                        "9223372036854775808",
                    )
                ],
            ],
            "shapes.csv": [
                SALE_HEADER,
                "",
                " ",
                SALE_HEADER,
                format_line(5, "A,B", 1),
                format_line(5, "A", 1)[:30],
            ],
            "other_header.csv": [
                ' latitude ,ID_MUTATION,"code_postal",latitude,extra',
                "1.5,x,2,bad,n.c.",
                ",,,,",
            ],
            "headless.csv": [None, format_line(5, "A", 1), ""],
            "header_only.csv": [SALE_HEADER],
        }
    )


def _station_files() -> list[dict]:
    header = " ID Line,Libelle Line , Libelle station,Commune nom,Commune code Insee,Longitude,Latitude  "
    return _make_file_lines(
        {
            "stations.csv": [
                header,
                'L1,01," Gare, Nord ",Paris,75110,2.35,48.88',
                "L1,1,X,Paris,n.c.,2,48",
                "L1",
            ]
        }
    )


def _make_saved_models(rng: random.Random) -> dict[str, list[dict]]:
    base_features = {
        "code_postal": (75003.5, 2.0),
        "month": (2.5, 1.0),
        "surface_reelle_bati": (55.0, 20.0),
    }
    features_by_model = {
        "forest": {
            **base_features,
            "station_surface_std": (20.0, 10.0),
            "geo_cluster": (4.5, 0.0),
        },
        "boosted": {
            **base_features,
            "nearest_metro_dist_km": (0.2, 0.1),
            "no_such_column": (0.0, 1.0),
            "split": (0.0, 1.0),
        },
        "monthly_forest": {
            **base_features,
            "valeur_fonciere": (0.0, 1.0),
            "MONTH": (2.5, 1.0),
        },
        "hollow": base_features,
        "treeless": base_features,
    }
    features = [
        dict(
            zip(
                schemas.SAVED_FEATURE,
                (key, 2 * i, name, rng.choice([None, center]), center, scale),
            )
        )
        for key, model_features in features_by_model.items()
        for i, (name, (center, scale)) in enumerate(model_features.items())
    ]

    nodes, node_ids = [], count(-20)

    def build_subtree(key: str, tree_no: int, depth: int) -> int | None:
        node = {
            "node_id": next(node_ids),
            "model_key": key,
            "tree_no": tree_no,
            "node_depth": depth,
        }
        if depth == 4 or rng.random() < 0.1:
            node |= {
                "node_type": "leaf",
                "leaf_value": None if key == "hollow" else rng.uniform(7000, 13000),
            }
        else:
            children = {
                side: build_subtree(key, tree_no, depth + 1)
                for side in ("left_id", "right_id")
            }
            name = rng.choice([*features_by_model.get(key, base_features), "unlisted"])
            node |= {
                "node_type": "node",
                "feature_name": name,
                "threshold": rng.uniform(-1, 1),
                **children,
            }
        if rng.random() < 0.25:
            node[
                rng.choice(
                    ["leaf_value", "feature_name", "threshold", "left_id", "right_id"]
                )
            ] = None
        nodes.append({**node, "n_samples": rng.randint(0, 50)})
        return 10**9 if rng.random() < 0.03 else node["node_id"]

    for key in (
        "forest",
        "boosted",
        "monthly_forest",
        "hollow",
        "featureless",
        "unknown",
    ):
        for tree_no in range(3):
            build_subtree(key, tree_no, 0)

    models = [
        dict(
            zip(
                schemas.SAVED_MODEL,
                (
                    key,
                    key.title(),
                    "mean" if "monthly" in key else "median",
                    aggregation,
                    base_score,
                ),
            )
        )
        for key in (*features_by_model, "featureless")
        for aggregation, base_score in [
            ("sum", -15000.0) if key == "boosted" else ("mean", 25.0)
        ]
    ]
    centers = [
        dict(zip(schemas.SAVED_CENTER, row))
        for row in [(7, 2.31, 48.85), (3, 2.31, 48.85), (5, 2.37, 48.86), (0, 9.0, 9.0)]
    ]
    return {
        "saved_models": models,
        "saved_features": features,
        "saved_nodes": nodes,
        "saved_centers": centers,
    }


def write(folder: Path, **overrides: list[dict]) -> str:
    """Write all input tables as Parquet, using the given rows for any table named in `overrides`."""
    rng = random.Random(7)
    tables = {
        "mutations": _make_register(rng),
        "mutation_feed": _make_feed(rng),
        "metro_stations": _make_stations(),
        "mutation_file_lines": _sale_files(),
        "station_file_lines": _station_files(),
        **_make_saved_models(rng),
        **overrides,
    }
    for name, rows in tables.items():
        write_rows(folder / f"{name}.parquet", rows, schemas.TABLES[name])
    return str(folder)
