"""Web client analytics on parsed requests. Expect skew: one proxy may send most of the traffic."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    inline,
    lit,
    nullif,
    row_number,
    sequence,
    struct,
    timestamp_seconds,
    transform,
    try_sum,
    unix_seconds,
    when,
    zeroifnull,
)

from logsentry.functions import http
from logsentry.functions.numbers import sum_if
from logsentry.functions.text import has_value, null_to_empty, tokens
from logsentry.functions.times import MINUTE, add_seconds, utc_day, window_index
from logsentry.operators.alerts import (
    format_attack_labels,
    drop_benign,
    is_attack,
    collect_label_set,
)
from logsentry.operators.graphs import connected_components
from logsentry.operators.ordered import (
    CHUNK_SECONDS,
    ChunkedWindow,
    with_global_row_number,
    time_chunk,
)
from logsentry.operators.requests import FIRST_REQUEST_GAP
from logsentry.operators.temporal import number_sessions, trailing_sum
from logsentry.sources.scratch import stage


def nullable_request_gap() -> Column:
    """Return `request_gap`, or null for a client's first request."""
    return nullif(col("request_gap"), lit(FIRST_REQUEST_GAP))


def build_client_profiles(labelled: DataFrame) -> DataFrame:
    """Aggregate each client's activity, request timing and detected attacks."""
    # The exact median keeps a count per distinct gap. Gaps are whole seconds that sum to at most
    # the time span, so a week has at most about 1,100 distinct values, regardless of traffic.
    return (
        labelled.filter(col("client_ip").isNotNull())
        .groupBy("client_ip")
        .agg(
            count("*").alias("n_requests"),
            count_if(is_attack()).alias("n_attacks"),
            format_attack_labels(collect_label_set(is_attack())),
            count_distinct("uri_stem").alias("n_paths"),
            F.sum("unknown_agent").alias("n_unknown_agent"),
            F.sum("unusual_method").alias("n_unusual_method"),
            try_sum(zeroifnull("response_bytes")).alias("response_bytes"),
            F.min("server_time").alias("first_seen"),
            F.max("server_time").alias("last_seen"),
            F.median(nullable_request_gap()).alias("median_gap"),
        )
    )


def sessionize_requests(
    requests: DataFrame, gap_seconds: int = 30 * MINUTE
) -> DataFrame:
    """Group each client's requests into sessions, split at gaps longer than `gap_seconds`."""
    sort_key = struct("server_time", "event_key", "uri_stem")
    chunk = window_index("server_time", min(gap_seconds, CHUNK_SECONDS)).alias("chunk")
    path_stats = stage(
        _distinct_timed_requests(
            requests, "uri_stem", http.is_error(col("status")).alias("is_error")
        )
        .groupBy("client_ip", chunk, "uri_stem")
        .agg(
            count("*").alias("n_requests"),
            count_if("is_error").alias("n_errors"),
            F.min(sort_key).alias("first"),
            F.max(sort_key).alias("last"),
        )
    )
    spans = path_stats.groupBy("client_ip", "chunk").agg(
        F.min("first.server_time").alias("first_ts"),
        F.max("last.server_time").alias("last_ts"),
    )
    return (
        path_stats.join(
            number_sessions(spans, ["client_ip"], gap_seconds), ["client_ip", "chunk"]
        )
        .groupBy("client_ip", "session_no")
        .agg(
            F.min("first")["server_time"].alias("started"),
            F.max("last")["server_time"].alias("ended"),
            F.sum("n_requests").alias("n_requests"),
            count_distinct("uri_stem").alias("n_paths"),
            F.sum("n_errors").alias("n_errors"),
            F.min("first")["uri_stem"].alias("entry_path"),
            F.max("last")["uri_stem"].alias("exit_path"),
        )
    )


def detect_bursts(
    requests: DataFrame, seconds: int = MINUTE, min_requests: int = 8
) -> DataFrame:
    """Return each client's peak sliding window, if it has at least `min_requests` requests."""
    deduped = stage(
        _distinct_timed_requests(
            requests, "uri_stem", http.is_not_found(col("status")).alias("is_404")
        )
    )
    per_second = deduped.groupBy(
        "client_ip", unix_seconds("server_time").alias("second")
    ).count()
    peak_window = F.max(struct("in_window", (-col("second")).alias("earliness")))
    peaks = (
        trailing_sum(per_second, ["client_ip"], "second", seconds, "count", "in_window")
        .filter(col("in_window") >= min_requests)
        .groupBy("client_ip")
        .agg(
            peak_window["in_window"].alias("peak_requests"),
            timestamp_seconds(-peak_window["earliness"]).alias("peak_time"),
        )
    )
    peak_start = add_seconds("peak_time", 1 - seconds)
    peak_chunks = sequence(
        window_index(peak_start, seconds), window_index("peak_time", seconds)
    )
    return (
        deduped.withColumn("chunk", window_index("server_time", seconds))
        .join(peaks.withColumn("chunk", explode(peak_chunks)), ["client_ip", "chunk"])
        .filter(col("server_time").between(peak_start, col("peak_time")))
        .groupBy(*peaks.columns)
        .agg(
            count_distinct("uri_stem").alias("n_paths"),
            count_if("is_404").alias("n_not_found"),
        )
    )


def compute_periodicity(
    requests: DataFrame,
    min_gaps: int = 10,
    min_period: int = 10,
    jitter_percent: int = 10,
    regular_percent: int = 80,
) -> DataFrame:
    """Measure the regularity of the gaps between each client's distinct request times.

    A gap is regular if it is within `jitter_percent` of the client's median. A client is periodic
    if at least `regular_percent` of its gaps are regular and the median is at least `min_period`
    seconds.
    """
    request_times = requests.select("client_ip", "server_time").dropna().distinct()
    time_window = ChunkedWindow(
        ["client_ip"], ["server_time"], time_chunk("server_time")
    )
    gap = (unix_seconds("server_time") - unix_seconds("previous")).alias("gap")
    lagged = time_window.previous(request_times, "previous", may_tie=False)
    histogram = lagged.groupBy("client_ip", gap).count().dropna()

    # A client's distinct gaps sum to at most the time span, so each window partition is small.
    by_client = Window.partitionBy("client_ip")
    reaches_median = col("through") * 2 >= col("n_gaps")
    median = col("median_gap")
    is_regular = F.abs(col("gap") - median) * 100 <= median * jitter_percent
    mostly_regular = col("n_regular") * 100 >= col("n_gaps") * regular_percent
    return (
        histogram.withColumn("n_gaps", F.sum("count").over(by_client))
        .filter(col("n_gaps") >= min_gaps)
        .withColumn("through", F.sum("count").over(by_client.orderBy("gap")))
        .withColumn(
            "median_gap", F.min(when(reaches_median, col("gap"))).over(by_client)
        )
        .groupBy("client_ip", "n_gaps", "median_gap")
        .agg(sum_if(is_regular, "count").alias("n_regular"))
        .withColumn("is_periodic", (median >= min_period) & mostly_regular)
    )


def group_clients_by_cookie(requests: DataFrame) -> DataFrame:
    """Group IPs transitively linked by shared cookies and count suspicious requests per group."""
    cookie = when(has_value(col("cookie")), col("cookie")).alias("cookie")
    suspect_key = when(http.is_suspicious_query(col("uri_query")), col("event_key"))
    client_cookies = stage(
        requests.filter(col("client_ip").isNotNull())
        .groupBy("client_ip", cookie)
        .agg(count_distinct(suspect_key).alias("n_suspect"))
    )
    # Linking each client to its cookie's minimum IP connects them without generating all pairs.
    cookies = client_cookies.filter(col("cookie").isNotNull())
    min_ips = stage(
        cookies.groupBy("cookie")
        .agg(F.min("client_ip").alias("neighbour"), count("*").alias("n_users"))
        .filter(col("n_users") > 1)
    )
    edges = cookies.join(min_ips, "cookie").select(
        col("client_ip").alias("node"), "neighbour"
    )
    components = connected_components(edges.filter(col("node") != col("neighbour")))
    members = stage(
        client_cookies.groupBy("client_ip")
        .agg(F.sum("n_suspect").alias("n_suspect"))
        .join(components.withColumnRenamed("node", "client_ip"), "client_ip", "left")
        .select(
            "client_ip",
            coalesce("component", "client_ip").alias("group_id"),
            "n_suspect",
        )
    )
    totals = members.groupBy("group_id").agg(
        count("*").alias("group_size"), F.sum("n_suspect").alias("group_suspect")
    )
    return members.join(stage(totals), "group_id").select("client_ip", *totals.columns)


def rank_unknown_agents(requests: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Rank user agents missing from the allowlist by client count, then request count."""
    agent = null_to_empty(http.normalize_user_agent(col("user_agent_raw"))).alias(
        "user_agent"
    )
    is_404 = http.is_not_found(col("status")).alias("is_404")
    unknown_agents = (
        requests.select("event_key", "ts", "client_ip", agent, is_404)
        .join(allowlist, "user_agent", "left_anti")
        .distinct()
        .groupBy("user_agent")
        .agg(
            count("*").alias("n_requests"),
            count_distinct("client_ip").alias("n_clients"),
            count_if("is_404").alias("n_not_found"),
            F.min("ts").alias("first_ts"),
        )
    )
    order_by = [desc("n_clients"), desc("n_requests"), "user_agent"]
    return with_global_row_number(unknown_agents, "agent_no", order_by)


def count_lookup_usage(
    requests: DataFrame, allowlist: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Count the lookup rows, matching requests and clients per allowlist and vocabulary entry."""

    def to_entry(list_name: str, text: Column) -> Column:
        return struct(lit(list_name).alias("list_name"), text.alias("entry"))

    join_keys = ["list_name", "entry"]
    lookup_df = (
        allowlist.select(to_entry("allowlist", col("user_agent")).alias("line"))
        .union(vocabulary.select(to_entry("vocabulary", col("term"))))
        .select("line.*")
    )
    terms = transform(
        array_distinct(tokens("uri_query")), lambda t: to_entry("vocabulary", t)
    )
    agent = to_entry("allowlist", http.normalize_user_agent(col("user_agent_raw")))
    usage = (
        requests.select("event_key", "client_ip", "uri_query", "user_agent_raw")
        .distinct()
        .select("client_ip", inline(array_append(terms, agent)))
        .join(lookup_df, join_keys, "left_semi")
        .groupBy(*join_keys)
        .agg(
            count("*").alias("n_requests"),
            count_distinct("client_ip").alias("n_clients"),
        )
    )
    entry_counts = lookup_df.groupBy(*join_keys).agg(count("*").alias("n_lines"))
    return entry_counts.join(usage, join_keys, "left").fillna(0)


def rank_attacked_paths(labelled: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` most attacked paths per day and attack type, with 2xx response counts."""
    window = Window.partitionBy("log_day", "prediction").orderBy(
        desc("n_attacks"), "uri_stem"
    )
    # Spark applies the rank filter within each task first, so few paths reach the window.
    return (
        drop_benign(labelled)
        .dropna(subset=["ts", "uri_stem"])
        .groupBy(utc_day("ts").alias("log_day"), "prediction", "uri_stem")
        .agg(
            count("*").alias("n_attacks"),
            count_distinct("client_ip").alias("n_clients"),
            count_if(col("status").startswith("2")).alias("n_served"),
        )
        .withColumn("path_no", row_number().over(window))
        .filter(col("path_no") <= top_n)
        .select(
            "log_day",
            "prediction",
            "path_no",
            "uri_stem",
            "n_attacks",
            "n_clients",
            "n_served",
        )
    )


def _distinct_timed_requests(
    requests: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Deduplicate requests, dropping those without a client IP or server time."""
    required = ["client_ip", "server_time"]
    return (
        requests.select("event_key", *required, *extra_cols)
        .dropna(subset=required)
        .distinct()
    )
