"""Reference SQL (DuckDB dialect) for queries whose result SQL can state, keyed by query name.

Tables are expected as views named after the input tables.  The SQL lives beside
each query's code; this module only gathers it.
"""

from __future__ import annotations

from lakewatch.plans import access, geo, prices, traffic


def oracle_queries() -> dict[str, str]:
    return {
        "status_by_day": access.STATUS_BY_DAY_SQL,
        "requests_by_hour": access.REQUESTS_BY_HOUR_SQL,
        "top_paths": access.TOP_PATHS_SQL,
        "top_clients": access.TOP_CLIENTS_SQL,
        "unique_clients_by_day": access.UNIQUE_CLIENTS_BY_DAY_SQL,
        "error_rate_by_path": access.ERROR_RATE_BY_PATH_SQL,
        "method_mix_by_day": access.METHOD_MIX_BY_DAY_SQL,
        "bot_share_by_day": access.BOT_SHARE_BY_DAY_SQL,
        "referrer_hosts": access.REFERRER_HOSTS_SQL,
        "scanner_clients": access.SCANNER_CLIENTS_SQL,
        "duplicate_log_lines": access.DUPLICATE_LOG_LINES_SQL,
        "first_seen_clients": access.FIRST_SEEN_CLIENTS_SQL,
        "late_lines": access.LATE_LINES_SQL,
        "client_sessions": access.CLIENT_SESSIONS_SQL,
        "invalid_geo_blocks": geo.INVALID_GEO_BLOCKS_SQL,
        "namesake_cities": geo.NAMESAKE_CITIES_SQL,
        "orphan_city_blocks": geo.ORPHAN_CITY_BLOCKS_SQL,
        "refresh_geo_ranges": geo.REFRESH_GEO_RANGES_SQL,
        "geolocate_access": traffic.GEOLOCATE_ACCESS_SQL,
        "requests_by_country_day": traffic.REQUESTS_BY_COUNTRY_DAY_SQL,
        "isp_by_country": traffic.ISP_BY_COUNTRY_SQL,
        "bytes_by_isp": traffic.BYTES_BY_ISP_SQL,
        "country_rank_colors": traffic.COUNTRY_RANK_COLORS_SQL,
        "traffic_report": traffic.TRAFFIC_REPORT_SQL,
        "latest_prices": prices.LATEST_PRICES_SQL,
        "price_changes": prices.PRICE_CHANGES_SQL,
        "product_counts_by_category_day": prices.PRODUCT_COUNTS_BY_CATEGORY_DAY_SQL,
    }
