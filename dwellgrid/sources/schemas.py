"""The declared schema of each input layer."""

RINGS_TYPE = "array<array<struct<x: double, y: double>>>"

# Province, regency, district and village.
ADMIN_AREA_COLUMNS = ("wadmpr", "wadmkk", "wadmkc", "wadmkd")
ADMIN_AREA_FIELDS = ", ".join(f"{name} string" for name in ADMIN_AREA_COLUMNS)

DEMAND_FIELDS = f"""
    objectid bigint, grid_id string,
    norm_distroad_invminmax double, norm_distbuiltup_invminmax double,
    norm_poi_minmaxdefault double, poi_domcategory string, local_moransi_categ string,
    {ADMIN_AREA_FIELDS}, shape__area double, shape__length double, rings {RINGS_TYPE}"""

LAYER_SCHEMAS = {
    "pings": "imsi string, date_time string, x double, y double, received_at timestamp_ntz",
    "ping_lines": "file_name string, line_no bigint, line_text string",
    "aoi_cells": f"objectid bigint, grid_id string, rings {RINGS_TYPE}",
    "demand_grid": DEMAND_FIELDS,
    "demand_edits": f"edit_id bigint, edited_at timestamp_ntz, edit_type string, {DEMAND_FIELDS}",
    "signal_own": f"""
        objectid bigint, grid_id string, {ADMIN_AREA_FIELDS}, source string,
        mean_levels_dbm double, mean_levels_dbm_category string, mean_levels_dbm_label string,
        shape string""",
    "signal_crowd": f"""
        objectid bigint, grid_id string, {ADMIN_AREA_FIELDS}, operator string, source string,
        weighted_signal_strength_dbm double, weighted_signal_strength_category string,
        weighted_signal_strength_label string, shape string""",
    "study_zones": f"zone_id bigint, zone_name string, zone_kind string, rings {RINGS_TYPE}",
    "points_of_interest": "poi_id bigint, poi_name string, category string, x double, y double",
    "roads": f"road_id bigint, road_class string, paths {RINGS_TYPE}",
    "built_up_areas": f"area_id bigint, rings {RINGS_TYPE}",
}
