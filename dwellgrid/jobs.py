"""All jobs, by name. Each takes a session and a folder of input, and returns a DataFrame."""

from dwellgrid.plans.coverage import benchmarks, holes, impact, interpolation, sites
from dwellgrid.plans.coverage import job as coverage_job
from dwellgrid.plans.layers import (
    audits,
    demand,
    directory,
    exchange,
    factors,
    publishing,
    repair,
)
from dwellgrid.plans.mobility import backfill, counts, locations, sensitivity, unmatched
from dwellgrid.plans.mobility import job as mobility_job
from dwellgrid.plans.models import (
    forecast,
    imputation,
    rhythms,
    routines,
    signal,
    transitions,
    weights,
)
from dwellgrid.plans.movement import anchors, flows, places, stays, track
from dwellgrid.plans.movement.profiles import subscriber_profiles
from dwellgrid.plans.presence import hotspots, maps, profiles, rankings, visitors
from dwellgrid.plans.roads import coverage as road_coverage
from dwellgrid.plans.roads import traffic
from dwellgrid.plans.traces import dwell, quality, spread
from dwellgrid.plans.zones import audiences, overlays, visits
from dwellgrid.streaming import (
    blank_spots,
    cell_load,
    health,
    ingest,
    landing,
    mobility,
    positions,
    sessions,
    silences,
)

MOBILITY_JOBS = (
    locations.subscriber_location,
    counts.location_cell_matches,
    counts.subscriber_mobility,
    mobility_job.attractiveness_index,
    mobility_job.mobility_run_counts,
    backfill.index_as_of_demand,
    sensitivity.index_weight_sensitivity,
    unmatched.unmatched_location_nearest_cell,
)
COVERAGE_JOBS = (
    coverage_job.signal_coverage,
    coverage_job.blank_spot_categories,
    benchmarks.operator_coverage_shares,
    benchmarks.model_crowd_agreement,
    benchmarks.cell_operator_standing,
    impact.blank_spot_rollup,
    impact.blank_spot_priority,
    impact.subscriber_blank_exposure,
    holes.blank_spot_regions,
    holes.nearest_covered_cell,
    interpolation.signal_gap_interpolation,
    sites.new_site_selection,
)
LAYER_JOBS = (
    audits.layer_key_audit,
    audits.polygon_check,
    directory.cell_directory,
    directory.cell_neighbours,
    demand.demand_grid_merge,
    exchange.layer_round_trip,
    repair.signal_key_repair,
    factors.demand_factors,
    publishing.result_layer_publish,
)
TRACE_JOBS = (
    quality.valid_pings,
    quality.ping_feed_quality,
    quality.position_jumps,
    quality.approx_heavy_subscribers,
    dwell.ping_dwell,
    dwell.approx_dwell_quantiles,
    spread.location_dispersion,
    spread.activity_ellipse,
    spread.daily_travel_range,
    spread.subscriber_median_centre,
)
MOVEMENT_JOBS = (
    track.hourly_cell_track,
    anchors.home_work_cells,
    anchors.commuter_matrix,
    flows.cell_flows,
    flows.frequent_cell_routes,
    flows.cell_flow_rank,
    flows.mobility_communities,
    stays.subscriber_stays,
    stays.subscriber_trips,
    stays.stay_density_clusters,
    places.poi_visits,
    subscriber_profiles,
)
ROAD_JOBS = (
    traffic.road_traffic_volumes,
    road_coverage.road_blank_stretches,
    road_coverage.backhaul_routes,
)
PRESENCE_JOBS = (
    profiles.cell_measures_normalised,
    profiles.cell_daypart_profile,
    profiles.crowd_surges,
    rankings.top_attractive_cells,
    rankings.poi_category_attractiveness,
    visitors.cell_daily_visitors,
    visitors.admin_mobility_rollup,
    visitors.approx_rolling_reach,
    hotspots.mobility_hotspots,
    maps.location_heat_pyramid,
    maps.location_kernel_density,
)
ZONE_JOBS = (
    visits.zone_daily_footfall,
    visits.zone_visits,
    audiences.zone_catchment,
    audiences.approx_zone_audience_overlap,
    overlays.zone_cell_intersections,
    overlays.zone_blank_area,
)
MODEL_JOBS = (
    weights.index_weight_fit,
    rhythms.cell_rhythm_clusters,
    forecast.cell_load_forecast,
    transitions.next_cell_model,
    signal.crowd_signal_model,
    signal.blank_spot_risk_model,
    routines.subscriber_routine_segments,
    routines.presence_by_segment,
    imputation.missing_hour_imputation,
    imputation.imputed_presence,
)
STREAM_JOBS = (
    mobility.stream_subscriber_location,
    mobility.stream_attractiveness_index,
    landing.stream_ping_dedup,
    positions.stream_latest_position,
    cell_load.stream_cell_load,
    sessions.stream_zone_sessions,
    silences.stream_signal_silences,
    blank_spots.stream_blank_spot_updates,
    health.stream_feed_health,
)

# The jobs whose folder holds input layers; the one other job reads a folder of text files.
LAYER_INPUT_JOBS = (
    *MOBILITY_JOBS,
    *COVERAGE_JOBS,
    *LAYER_JOBS,
    *TRACE_JOBS,
    *MOVEMENT_JOBS,
    *ROAD_JOBS,
    *PRESENCE_JOBS,
    *ZONE_JOBS,
    *MODEL_JOBS,
    *STREAM_JOBS,
)
JOBS = {job.__name__: job for job in (*LAYER_INPUT_JOBS, ingest.ingest_ping_files)}
