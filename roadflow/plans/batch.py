"""Analytic jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

These are the reports, statistics, camera-health and data-quality views a
team runs over the raw reading table, the delivered lines and the camera
metadata.  Each one reads only the tables and columns it needs, so scans
prune columns and push filters into Parquet.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators import asof, clusters, curation, neighbours, regression, shifts
from roadflow.operators import cameras as cam_ops
from roadflow.operators import forecast as fc
from roadflow.operators import incidents
from roadflow.operators import kpis as kpi_ops
from roadflow.operators import quality as q_ops
from roadflow.operators import reports as rep
from roadflow.operators import sequences as seq
from roadflow.operators import stats
from roadflow.plans import tables as t
from roadflow.plans.tables import job
from roadflow.sources.cameras import camera_positions, metadata_zones

UTC = dt.timezone.utc
# Span of the dense 5-minute series: four weeks of arrivals from 2 March 2026.
SERIES_START = dt.datetime(2026, 3, 2, tzinfo=UTC)
SERIES_END = dt.datetime(2026, 3, 30, tzinfo=UTC)
# Forecast cut: the week from 23 March 2026 is predicted from the weeks before it.
FORECAST_CUT = dt.datetime(2026, 3, 23, tzinfo=UTC)

# The change feed reports what readings landed from 16 March 2026 on changed.
FEED_CUTOFF = dt.datetime(2026, 3, 16, tzinfo=UTC)


def _kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi_ops.zone_kpis(t.readings(spark, data_dir))


# ------------------------------------------------------------------ windows


@job
def zone_kpis_5min(spark, data_dir):
    """Per zone and 5-minute window: mean speed, total vehicles, mean congestion, critical flag."""
    return _kpis(spark, data_dir)


@job
def hourly_congestion(spark, data_dir):
    """Per zone and hour window: mean congestion of the readings."""
    return kpi_ops.hourly_congestion(t.readings(spark, data_dir))


@job
def camera_kpis_5min(spark, data_dir):
    """Per camera and 5-minute window: readings, means, vehicles, critical flag."""
    return kpi_ops.camera_kpis(t.readings(spark, data_dir))


@job
def sliding_zone_kpis(spark, data_dir):
    """Per zone, 15-minute windows every 5 minutes."""
    return kpi_ops.sliding_kpis(t.readings(spark, data_dir), 15, 5)


@job
def zone_kpis_by_camera_zone(spark, data_dir):
    """5-minute KPIs grouped by each camera's listed zone."""
    zones = metadata_zones(t.cameras(spark, data_dir))
    return kpi_ops.kpis_by_metadata_zone(t.readings(spark, data_dir), zones)


# ------------------------------------------------------------------ reports


@job
def avg_speed_by_zone(spark, data_dir):
    """Mean of the 5-minute windows' mean speeds per zone, slowest first: which zones crawl."""
    return rep.avg_speed_by_zone(_kpis(spark, data_dir))


@job
def avg_speed_by_zone_events(spark, data_dir):
    """Mean speed per zone over every reading, slowest first; each reading weighs the same."""
    return rep.avg_speed_by_zone_events(t.readings(spark, data_dir))


@job
def critical_zone_counts(spark, data_dir, flag: str = "CRITICAL", k: int = 10):
    """The ``k`` zones with the most windows flagged ``flag``: where congestion recurs."""
    return rep.critical_zone_counts(_kpis(spark, data_dir), flag, k)


@job
def critical_alerts(spark, data_dir, flag: str = "CRITICAL"):
    """The 5-minute zone windows flagged ``flag``, as a queryable table."""
    return rep.flagged_windows(_kpis(spark, data_dir), flag)


@job
def vehicles_per_hour(spark, data_dir):
    """Vehicles per calendar hour over all zones, oldest first: the city-wide volume curve."""
    return rep.vehicles_per_hour(_kpis(spark, data_dir))


@job
def vehicles_per_hour_by_zone(spark, data_dir):
    """Vehicles and window count per zone and calendar hour, for hourly trend charts."""
    return rep.vehicles_per_hour_by_zone(_kpis(spark, data_dir))


@job
def congestion_by_hour_of_day(spark, data_dir):
    """Summed window congestion per hour of day and zone, all dates folded together."""
    return rep.congestion_by_hour_of_day(_kpis(spark, data_dir))


@job
def top_congested_zones(spark, data_dir, n: int = 5):
    """For each hour of day, the ``n`` most congested zones (the flagship report)."""
    return rep.top_congested_zones(rep.congestion_by_hour_of_day(_kpis(spark, data_dir)), n)


@job
def top_congested_zones_by_date(spark, data_dir, n: int = 5):
    """For each hour of each date, the ``n`` most congested zones, for daily operations reviews."""
    return rep.top_congested_zones_by_date(_kpis(spark, data_dir), n)


@job
def congestion_heatmap(spark, data_dir):
    """Mean congestion per zone and hour of day, one column per hour, for the dashboard heatmap."""
    return rep.hours_of_day_heatmap(t.readings(spark, data_dir))


@job
def zone_kpi_summary(spark, data_dir):
    """Zone-wise KPIs over all windows: mean speed, vehicles, mean congestion, window counts."""
    return rep.zone_kpi_summary(_kpis(spark, data_dir))


@job
def rolling_congestion_average(spark, data_dir, span_minutes: int = 30):
    """Per zone, the mean of the window means over the trailing ``span_minutes``."""
    return rep.rolling_congestion_average(_kpis(spark, data_dir), span_minutes)


@job
def busiest_windows_topk(spark, data_dir, k: int = 10):
    """The ``k`` zone windows that carried the most vehicles."""
    return rep.busiest_windows(_kpis(spark, data_dir), k)


@job
def critical_share_by_zone_day(spark, data_dir):
    """Per zone and day, the share of 5-minute windows that were critical."""
    return rep.critical_share_by_zone_day(_kpis(spark, data_dir))


@job
def daily_zone_summary(spark, data_dir):
    """Per event date and zone: readings, vehicles, mean speed and congestion, critical windows."""
    return rep.daily_zone_summary(t.readings(spark, data_dir))


@job
def day_over_day_change(spark, data_dir):
    """Daily vehicles per zone against the previous calendar day."""
    return rep.day_over_day_change(rep.daily_zone_summary(t.readings(spark, data_dir)))


@job
def zone_rank_by_day(spark, data_dir):
    """Zones ranked within each day by vehicles (dense rank, largest first)."""
    return rep.zone_rank_by_day(rep.daily_zone_summary(t.readings(spark, data_dir)))


@job
def peak_hour_per_zone(spark, data_dir):
    """Per zone and event date, the hour with the most vehicles."""
    return rep.peak_hour_per_zone(t.readings(spark, data_dir))


@job
def weekday_hour_profile(spark, data_dir):
    """Typical congestion per zone by ISO weekday and hour: the weekly pattern."""
    return rep.weekday_hour_profile(t.readings(spark, data_dir))


@job
def zone_hour_rollup(spark, data_dir):
    """Readings and vehicles per zone, date and hour with day, zone and grand subtotals."""
    return rep.zone_hour_rollup(t.readings(spark, data_dir))


@job
def congestion_anomalies(spark, data_dir):
    """Hours whose zone congestion lies 3+ sample deviations from that zone's usual level then."""
    return rep.congestion_anomalies(kpi_ops.hourly_congestion(t.readings(spark, data_dir)))


@job
def ewma_congestion(spark, data_dir, alpha: float = 0.3):
    """Per zone, an exponentially weighted moving average of the window means, in window order."""
    return seq.ewma(_kpis(spark, data_dir), alpha)


@job
def congestion_episodes(spark, data_dir):
    """Per zone, runs of back-to-back critical windows with their length and peak."""
    return rep.congestion_episodes(_kpis(spark, data_dir))


@job
def fill_empty_windows(spark, data_dir, start: dt.datetime = SERIES_START, end: dt.datetime = SERIES_END):
    """A dense 5-minute series per zone over ``[start, end)``, empty windows filled with zeros."""
    return rep.fill_empty_windows(_kpis(spark, data_dir), start, end)


@job
def congestion_forecast(spark, data_dir, cut: dt.datetime = FORECAST_CUT):
    """Hourly zone congestion for the week from ``cut``, predicted from the weeks before it."""
    return fc.seasonal_forecast(kpi_ops.hourly_congestion(t.readings(spark, data_dir)), cut)


@job
def zone_incident_windows(spark, data_dir):
    """Hours where one zone's congestion jumps while the other zones stay level: incidents, not rush hours."""
    return incidents.zone_incident_windows(t.readings(spark, data_dir))


@job
def alert_timeliness(spark, data_dir):
    """When each critical window's alert first rose as readings came in, how late, and whether it held."""
    return incidents.alert_timeliness(t.readings(spark, data_dir))


@job
def kpi_change_feed(spark, data_dir, cutoff: dt.datetime = FEED_CUTOFF):
    """The KPI rows that readings landed from ``cutoff`` on added or changed, for a reporting database."""
    return kpi_ops.kpi_changes(t.readings(spark, data_dir), cutoff)


# --------------------------------------------------------------- statistics


@job
def status_counts_by_zone(spark, data_dir):
    """Per zone, readings the cameras labelled NORMAL, BUSY, CRITICAL, or otherwise."""
    return stats.status_counts_by_zone(t.readings(spark, data_dir))


@job
def speed_congestion_correlation(spark, data_dir):
    """Per zone, the Pearson correlation between reading speed and congestion index."""
    return stats.speed_congestion_correlation(t.readings(spark, data_dir))


@job
def speed_percentiles_by_zone(spark, data_dir):
    """Approximate median, 90th and 99th percentile of reading speeds per zone."""
    return stats.speed_percentiles_by_zone(t.readings(spark, data_dir))


@job
def median_speed_by_zone(spark, data_dir):
    """Exact median reading speed per zone."""
    return stats.median_speed_by_zone(t.readings(spark, data_dir))


@job
def speed_histogram_by_zone(spark, data_dir):
    """Readings per zone in 5-unit speed bins."""
    return stats.speed_histogram_by_zone(t.readings(spark, data_dir))


@job
def approx_distinct_cameras_by_zone_hour(spark, data_dir):
    """Readings and distinct cameras per zone and hour (an exact two-level count unless a sketch is asked for)."""
    return stats.approx_distinct_cameras(t.readings(spark, data_dir))


@job
def status_mismatch_report(spark, data_dir):
    """Reported status against the status the index implies, per zone: label quality."""
    return stats.status_mismatch_report(t.readings(spark, data_dir))


# ------------------------------------------------------------------ cameras


@job
def camera_activity_sessions(spark, data_dir, gap_minutes: int = 10):
    """Per camera, event-time sessions split by ``gap_minutes`` of silence."""
    return seq.activity_sessions(t.readings(spark, data_dir), gap_minutes)


@job
def camera_reading_gaps(spark, data_dir, min_gap_minutes: int = 60):
    """Per camera, arrival gaps longer than ``min_gap_minutes``: outages in delivery."""
    return seq.arrival_gaps(t.readings(spark, data_dir), min_gap_minutes)


@job
def stuck_sensor_runs(spark, data_dir, min_run: int = 5):
    """Runs of ``min_run``+ consecutive identical measures from one camera: stuck sensors."""
    return seq.stuck_runs(q_ops.dedupe_readings(t.readings(spark, data_dir)), min_run)


@job
def camera_clock_skew(spark, data_dir):
    """Per camera, how often and how far event times run ahead of arrival or lag behind it."""
    return cam_ops.clock_skew(t.readings(spark, data_dir))


@job
def arrival_lateness_profile(spark, data_dir):
    """Readings per zone and lateness band, to size watermarks and reruns."""
    return cam_ops.arrival_lateness(t.readings(spark, data_dir))


@job
def camera_daily_activity(spark, data_dir):
    """Per camera and arrival day: readings, first and last arrival, zone names used."""
    return cam_ops.daily_activity(t.readings(spark, data_dir))


@job
def top_busy_cameras(spark, data_dir, k: int = 20):
    """The ``k`` cameras that counted the most vehicles."""
    return cam_ops.top_cameras(t.readings(spark, data_dir), k)


@job
def camera_inventory_by_zone(spark, data_dir):
    """Cameras per listed zone, installation-year range and cameras lacking a position."""
    return cam_ops.inventory_by_zone(t.cameras(spark, data_dir))


@job
def geo_congestion_grid(spark, data_dir):
    """Readings and mean congestion per 0.01-degree cell at each camera's listed position."""
    return cam_ops.geo_grid(t.readings(spark, data_dir), camera_positions(t.cameras(spark, data_dir)))


@job
def silent_cameras(spark, data_dir):
    """Listed cameras that sent no reading at all."""
    return cam_ops.silent_cameras(t.cameras(spark, data_dir), t.readings(spark, data_dir))


@job
def unknown_cameras(spark, data_dir):
    """Camera ids that send readings but have no listing."""
    return cam_ops.unknown_cameras(t.readings(spark, data_dir), t.cameras(spark, data_dir))


@job
def camera_zone_mismatch(spark, data_dir):
    """Readings whose zone differs from their camera's listed zone, per camera and zone pair."""
    zones = metadata_zones(t.cameras(spark, data_dir))
    return cam_ops.zone_mismatch(t.readings(spark, data_dir), zones)


@job
def camera_metadata_conflicts(spark, data_dir):
    """Cameras listed more than once, and whether their listings disagree."""
    return cam_ops.metadata_conflicts(t.cameras(spark, data_dir))


@job
def camera_dimension(spark, data_dir):
    """One listing per camera, conflicts settled by the zone that the camera's readings name."""
    return curation.camera_dimension(t.cameras(spark, data_dir), t.readings(spark, data_dir))


@job
def camera_peer_comparison(spark, data_dir):
    """Each camera's congestion beside that of other cameras in the same zone and 5 minutes."""
    return incidents.camera_peer_comparison(t.readings(spark, data_dir))


# ------------------------------------------------------------------ quality


@job
def parse_event_time(spark, data_dir):
    """Every reading with its event-time text turned into a UTC timestamp (null when invalid)."""
    return q_ops.parse_times(t.readings(spark, data_dir))


@job
def classify_event_status(spark, data_dir):
    """Every reading with the status its congestion index implies."""
    return q_ops.classify_readings(t.readings(spark, data_dir))


@job
def dedupe_readings(spark, data_dir):
    """One copy of each identical raw reading row."""
    return q_ops.dedupe_readings(t.readings(spark, data_dir))


@job
def dedupe_lines(spark, data_dir):
    """One row per distinct JSON-object line text: its earliest delivery."""
    return q_ops.dedupe_lines(t.lines(spark, data_dir))


@job
def reading_quality_summary(spark, data_dir):
    """Daily data-quality counts for the raw readings."""
    return q_ops.quality_summary(t.readings(spark, data_dir), t.cameras(spark, data_dir))


@job
def zone_name_variants(spark, data_dir):
    """Zone names spelled several ways (case, outer spaces, Unicode form)."""
    return q_ops.zone_name_variants(t.readings(spark, data_dir))


@job
def json_schema_drift_report(spark, data_dir):
    """Daily counts of delivered lines per record-shape issue."""
    return q_ops.drift_report(t.lines(spark, data_dir))


# ------------------------------------------------------------------ models and maps


@job
def readings_with_zone_state(spark, data_dir):
    """Each reading with its zone's congestion as known when it landed, to train models without looking ahead."""
    return asof.with_zone_state(t.readings(spark, data_dir))


@job
def nearest_cameras(spark, data_dir, k: int = 5):
    """The nearest other cameras of each camera, to stand in for it during an outage."""
    return neighbours.nearest_cameras(camera_positions(t.cameras(spark, data_dir)), k)


@job
def fill_camera_outages(spark, data_dir, start: dt.datetime = SERIES_START, end: dt.datetime = SERIES_END):
    """A complete hourly congestion series for every placed camera, missing hours filled from the nearest cameras."""
    return neighbours.fill_outages(t.readings(spark, data_dir), camera_positions(t.cameras(spark, data_dir)), start, end)


@job
def congestion_clusters(spark, data_dir):
    """Traffic jams as they spread over the map: touching congested places in the same or following hours as one jam."""
    return clusters.traffic_jams(t.readings(spark, data_dir), camera_positions(t.cameras(spark, data_dir)))


@job
def zone_lead_lag(spark, data_dir):
    """For each two zones, which one's unusual congestion comes first and by how many minutes."""
    return shifts.lead_lag(t.readings(spark, data_dir))


@job
def congestion_change_points(spark, data_dir, start: dt.datetime = SERIES_START, end: dt.datetime = SERIES_END):
    """When each zone's congestion level shifted for good, and how clear the shift is."""
    return shifts.change_points(t.readings(spark, data_dir), start, end)


@job
def congestion_regression(spark, data_dir, first_day: dt.date = FORECAST_CUT.date(), last_day: dt.date = SERIES_END.date() - dt.timedelta(days=1)):
    """Hourly congestion of the next day by regression on earlier days, with a band of likely values."""
    return regression.next_day_congestion(t.readings(spark, data_dir), first_day, last_day)
