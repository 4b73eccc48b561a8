"""Explicit schemas for the input tables. Schema inference is never used."""

from collections.abc import Mapping

Schema = Mapping[str, str]

# The sale register: one row per property unit in a deed, with no primary key.
REGISTER: Schema = {
    "id_mutation": "string",
    "date_mutation": "string",
    "numero_disposition": "int",
    "nature_mutation": "string",
    "valeur_fonciere": "double",
    "adresse_numero": "int",
    "adresse_suffixe": "string",
    "adresse_nom_voie": "string",
    "code_postal": "bigint",
    "code_commune": "string",
    "nom_commune": "string",
    "code_departement": "string",
    "id_parcelle": "string",
    "lot1_numero": "string",
    "lot1_surface_carrez": "double",
    "nombre_lots": "int",
    "type_local": "string",
    "surface_reelle_bati": "double",
    "nombre_pieces_principales": "double",
    "surface_terrain": "double",
    "longitude": "double",
    "latitude": "double",
}

# The subset of register columns used in the analysis.
SALE: Schema = {
    name: REGISTER[name]
    for name in (
        "id_mutation",
        "date_mutation",
        "nature_mutation",
        "valeur_fonciere",
        "adresse_nom_voie",
        "code_postal",
        "type_local",
        "surface_reelle_bati",
        "nombre_pieces_principales",
        "longitude",
        "latitude",
    )
}

# New and corrected deeds. Records with the same id_mutation and published_at form one version of a deed.
FEED: Schema = {"record_id": "bigint", "published_at": "timestamp_ntz", **SALE}

# One row per metro line and station.
STATION: Schema = {
    "id_line": "string",
    "libelle_line": "string",
    "libelle_station": "string",
    "commune_nom": "string",
    "commune_code_insee": "bigint",
    "longitude": "double",
    "latitude": "double",
}

# Raw, unparsed CSV lines. Line 1 of each file is its header.
FILE_LINE: Schema = {"file_name": "string", "line_no": "bigint", "line_text": "string"}

SAVED_MODEL: Schema = {
    "model_key": "string",
    "model_name": "string",
    "cell_kind": "string",
    "combine_rule": "string",
    "base_value": "double",
}

SAVED_FEATURE: Schema = {
    "model_key": "string",
    "feature_no": "bigint",
    "feature_name": "string",
    "fill_value": "double",
    "center_value": "double",
    "scale_value": "double",
}

SAVED_CATEGORY: Schema = {
    "model_key": "string",
    "feature_name": "string",
    "category": "double",
    "encoded_value": "double",
}

SAVED_NODE: Schema = {
    "node_id": "bigint",
    "model_key": "string",
    "tree_no": "bigint",
    "node_depth": "int",
    "node_type": "string",
    "feature_name": "string",
    "threshold": "double",
    "left_id": "bigint",
    "right_id": "bigint",
    "leaf_value": "double",
    "n_samples": "bigint",
}

SAVED_CENTER: Schema = {
    "geo_cluster": "bigint",
    "longitude": "double",
    "latitude": "double",
}

SAVED_STATION_STATISTICS: Schema = {
    "stats_id": "bigint",
    "nearest_metro_station": "string",
    "station_avg_surface": "double",
    "station_surface_std": "double",
    "station_median_surface": "double",
    "station_tx_count": "bigint",
    "station_avg_rooms": "double",
    "station_rooms_std": "double",
    "station_median_rooms": "double",
    "station_surface_range": "double",
}

SAVED_POSTAL_HISTORY: Schema = {
    "code_postal": "bigint",
    "historical_tx_count": "bigint",
    "median_value": "double",
}

SAVED_SETTINGS: Schema = {
    "model_key": "string",
    "first_sale_date": "date",
    "lower_bound": "double",
    "upper_bound": "double",
}

TABLES: Mapping[str, Schema] = {
    "mutations": REGISTER,
    "mutation_feed": FEED,
    "mutation_file_lines": FILE_LINE,
    "metro_stations": STATION,
    "station_file_lines": FILE_LINE,
    "saved_models": SAVED_MODEL,
    "saved_features": SAVED_FEATURE,
    "saved_categories": SAVED_CATEGORY,
    "saved_nodes": SAVED_NODE,
    "saved_centers": SAVED_CENTER,
    "saved_station_stats": SAVED_STATION_STATISTICS,
    "saved_postal_history": SAVED_POSTAL_HISTORY,
    "saved_settings": SAVED_SETTINGS,
}


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark's readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())
