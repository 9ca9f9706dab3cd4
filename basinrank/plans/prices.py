"""Price history, forward returns, and the mapping from listed symbols to price vendor symbols."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_contains,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    datediff,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    lag,
    lead,
    lit,
    max_by,
    pmod,
    sequence,
    trunc,
    try_divide,
    when,
    xxhash64,
)

from basinrank.functions.numeric import finite, fill_null
from basinrank.functions.symbols import symbol_root, symbol_suffix
from basinrank.operators.keyed import first_per_key, last_per_key
from basinrank.operators.lookup import broadcast_if_small
from basinrank.session import get_shuffle_partitions
from basinrank.settings import PriceRules
from basinrank.sources.scratch import pin

# A symbol is a hot key if its raw row count exceeds both this minimum and this fraction of the mean rows per task.
MIN_HOT_ROWS, HOT_SHARE_OF_TASK = 5_000, 1 / 8
# Approximate maximum number of companies per salt value when joining a vendor symbol's returns.
MAX_COMPANIES_PER_LANE = 100
# Approximate number of raw rows that one task can group and sort without spilling.
ROWS_PER_TASK = 2**20


def last_fetched(prices: DataFrame) -> DataFrame:
    """Deduplicate to the last fetched close per vendor symbol and date. Non-finite closes become null."""
    return prices.groupBy("vendor_symbol", "trade_date").agg(
        finite(max_by("adj_close", "fetched_at")).alias("adj_close"),
        F.max("fetched_at").alias("fetched_at"),
    )


def filter_lookback_years(prices: DataFrame, as_of: date, years: int) -> DataFrame:
    """Filter to rows with a trade date in the ``years`` up to ``as_of``, inclusive at both ends."""
    return prices.filter(
        col("trade_date").between(_years_before(as_of, years), lit(as_of))
    )


def summarise_activity(prices: DataFrame, as_of: date, rules: PriceRules) -> DataFrame:
    """Return each vendor symbol's raw row count and last trade date over the longest lookback window."""
    recent = filter_lookback_years(
        prices, as_of, max(rules.history_years, rules.resolution_years)
    )
    counts = recent.groupBy("vendor_symbol").agg(
        count("*").alias("n_rows"), F.max("trade_date").alias("last_date")
    )
    return pin(counts)


def plan_symbol_partitioning(
    prices: DataFrame, extra_rows: int = 0
) -> tuple[int, Column]:
    """Return the partition count for a shuffle by symbol, and a predicate matching the rows of hot symbols.

    ``extra_rows`` is the number of additional rows shuffled per symbol, which counts towards the partition count.
    """
    counts = prices.groupBy("vendor_symbol").count()
    n_symbols, n_rows, max_rows = (
        stat or 0
        for stat in counts.agg(count("*"), F.sum("count"), F.max("count")).first()
    )
    n_tasks = max(
        (n_rows + n_symbols * extra_rows) // ROWS_PER_TASK + 1,
        prices.sparkSession.sparkContext.defaultParallelism,
    )
    threshold = max(MIN_HOT_ROWS, n_rows / n_tasks * HOT_SHARE_OF_TASK)
    hot_keys = (
        [symbol for symbol, _ in counts.filter(col("count") > threshold).collect()]
        if max_rows > threshold
        else []
    )
    is_hot = col("vendor_symbol").isin(
        [symbol for symbol in hot_keys if symbol is not None]
    )
    return n_tasks, fill_null(is_hot, None in hot_keys) if hot_keys else lit(False)


def build_price_series(prices: DataFrame, landed: DataFrame) -> DataFrame:
    """Return the rows of ``last_fetched``, partitioned by symbol so per-symbol windows need no further shuffle.

    Shuffling by date and then by symbol would move the largest table twice. Only hot symbols, identified
    from the ``landed`` activity summary, take that path, which pre-aggregates them to one row per date.
    All other symbols are shuffled once and deduplicated in the sorted window.
    """
    is_hot = col("vendor_symbol").isin(_find_hot_symbols(landed))
    fetch_window = Window.partitionBy("vendor_symbol").orderBy(
        "trade_date", "fetched_at"
    )
    return (
        prices.filter(~is_hot)
        .unionByName(last_fetched(prices.filter(is_hot)))
        .withColumn(
            "superseded",
            lead("trade_date").over(fetch_window).eqNullSafe(col("trade_date")),
        )
        .filter(~col("superseded"))
        .select(
            "vendor_symbol",
            "trade_date",
            finite("adj_close").alias("adj_close"),
            "fetched_at",
        )
    )


def forward_returns(closes: DataFrame, horizon_rows: int) -> DataFrame:
    """Compute the return from each trade date to ``horizon_rows`` rows later, dropping null returns."""
    return _with_forward_return(closes, horizon_rows).filter(
        col("ret_fwd_12m").isNotNull()
    )


def get_latest_returns(closes: DataFrame, horizon_rows: int) -> DataFrame:
    """Return each vendor symbol's latest non-null forward return, or nulls if it has none."""
    return_date = when(col("ret_fwd_12m").isNotNull(), col("trade_date"))
    return last_per_key(
        _with_forward_return(closes, horizon_rows), ["vendor_symbol"], return_date
    )


def get_month_end_returns(returns: DataFrame) -> DataFrame:
    """Return the last forward return per vendor symbol and calendar month."""
    return last_per_key(
        with_month_start(returns), ["vendor_symbol", "month_start"], "trade_date"
    )


def get_month_start_returns(returns: DataFrame) -> DataFrame:
    """Return the first forward return per vendor symbol and calendar month."""
    return first_per_key(
        with_month_start(returns), ["vendor_symbol", "month_start"], "trade_date"
    )


def with_month_start(rows: DataFrame) -> DataFrame:
    """Add ``month_start``, the first day of the trade date's month."""
    return rows.withColumn("month_start", trunc("trade_date", "month"))


def resolve_vendor_symbols(
    symbols: DataFrame, landed: DataFrame, as_of: date, rules: PriceRules
) -> DataFrame:
    """Map each symbol to its first candidate with recent activity in ``landed``, or to null if there is none.

    The candidates are the symbol itself, then its root with each exchange suffix that the symbol does
    not end with. To avoid cross joining symbols with suffixes, the priced symbols are indexed by
    root, with at most one entry per suffix.
    """
    priced = landed.filter(
        col("last_date") >= _years_before(as_of, rules.resolution_years)
    ).select("vendor_symbol")
    suffixes = lit(list(rules.suffixes)).cast("array<string>")
    suffixes_by_root = (
        priced.select(
            symbol_root("vendor_symbol").alias("root"),
            symbol_suffix("vendor_symbol").alias("suffix"),
        )
        .filter(array_contains(suffixes, col("suffix")))
        .groupBy("root")
        .agg(collect_list("suffix").alias("priced_suffixes"))
    )
    fallback_suffixes = F.filter(
        suffixes,
        lambda suffix: array_contains("priced_suffixes", suffix)
        & ~col("symbol").endswith(suffix),
    )
    return (
        symbols.join(
            priced.withColumn("symbol", col("vendor_symbol")), "symbol", "left"
        )
        .withColumn("root", symbol_root("symbol"))
        .join(broadcast_if_small(suffixes_by_root), "root", "left")
        .select(
            "symbol",
            coalesce("vendor_symbol", concat("root", get(fallback_suffixes, 0))).alias(
                "vendor_symbol"
            ),
        )
    )


def price_keys(symbol_map: DataFrame) -> DataFrame:
    """Fill null ``vendor_symbol`` values in the symbol map with the listed symbol."""
    return symbol_map.withColumn("vendor_symbol", coalesce("vendor_symbol", "symbol"))


def join_company_returns(returns: DataFrame, companies: DataFrame) -> DataFrame:
    """Join ``returns`` to ``companies`` on ``vendor_symbol``, salting skewed keys.

    Add company-level columns before this step so that the large side is joined only once. A vendor
    symbol shared by many companies skews the output while both inputs look balanced, which adaptive
    query execution cannot detect. Its companies are therefore salted (the ``lane`` column), and its
    returns are replicated for each salt value.
    """
    companies = pin(companies)
    n_salts = ceil(count("*") / MAX_COMPANIES_PER_LANE).alias("lanes")
    skewed_keys = (
        companies.groupBy("vendor_symbol").agg(n_salts).filter(col("lanes") > 1)
    )
    if skewed_keys.isEmpty():
        return returns.join(broadcast_if_small(companies), "vendor_symbol")

    skewed_keys = broadcast_if_small(skewed_keys)
    n_salts = fill_null("lanes", 1)
    replicated = returns.join(skewed_keys, "vendor_symbol", "left").withColumn(
        "lane", explode(sequence(lit(1), n_salts))
    )
    salted = companies.join(skewed_keys, "vendor_symbol", "left").withColumn(
        "lane", pmod(xxhash64("symbol"), n_salts) + 1
    )
    join_keys = ["vendor_symbol", "lane"]
    return (
        replicated.drop("lanes")
        .repartition(*join_keys)
        .join(salted.drop("lanes"), join_keys)
        .drop("lane")
    )


def anchors(latest: DataFrame, companies: DataFrame) -> DataFrame:
    """Return each company's latest non-null forward return, omitting companies without one."""
    matched = latest.filter(col("ret_fwd_12m").isNotNull()).join(
        broadcast_if_small(companies), "vendor_symbol"
    )
    return matched.select("symbol", "vendor_symbol", "trade_date", "ret_fwd_12m")


def compute_monthly_coverage(prices: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Compute the exact raw row count and approximate distinct counts of symbols and symbol-days per month.

    The HyperLogLog estimates have a relative standard error of ``1.04 / sqrt(2 ** precision_bits)``.
    """

    def approx_distinct(*columns: str) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(xxhash64(*columns), precision_bits))

    return (
        with_month_start(prices)
        .groupBy("month_start")
        .agg(
            count("*").alias("n_rows"),
            approx_distinct("vendor_symbol").alias("approx_symbols"),
            approx_distinct("vendor_symbol", "trade_date").alias("approx_symbol_days"),
        )
    )


def compute_feed_quality(prices: DataFrame) -> DataFrame:
    """Compute each vendor symbol's date range, longest gap, and counts of unusable and restated closes."""
    # Only hot symbols are shuffled by date first. For the rest, both aggregations and the window share one shuffle.
    n_tasks, is_hot = plan_symbol_partitioning(prices)
    non_hot_prices = prices.filter(~is_hot).repartition(n_tasks, "vendor_symbol")
    return _aggregate_quality_metrics(non_hot_prices).unionByName(
        _aggregate_quality_metrics(prices.filter(is_hot))
    )


def _aggregate_quality_metrics(prices: DataFrame) -> DataFrame:
    close = finite("adj_close")
    daily_stats = prices.groupBy("vendor_symbol", "trade_date").agg(
        count("*").alias("n_rows"),
        max_by(close, "fetched_at").alias("close"),
        ((F.min(close) < F.max(close)) | count(close).between(1, count("*") - 1)).alias(
            "restated"
        ),
    )
    gap = datediff(
        "trade_date",
        lag("trade_date").over(
            Window.partitionBy("vendor_symbol").orderBy("trade_date")
        ),
    )
    return (
        daily_stats.withColumn("gap", gap)
        .groupBy("vendor_symbol")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_days"),
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
            F.max("gap").cast("long").alias("longest_gap_days"),
            count_if(col("close").isNull() | (col("close") <= 0)).alias(
                "n_unusable_days"
            ),
            count_if("restated").alias("n_restated_days"),
        )
    )


def _find_hot_symbols(landed: DataFrame) -> list[str]:
    """Collect the hot symbols. The threshold limits them to eight per task, regardless of table size."""
    mean_task_rows = (
        landed.agg(F.sum("n_rows")).first()[0] or 0
    ) / get_shuffle_partitions(landed.sparkSession)
    hot_symbols = landed.filter(
        col("n_rows") > max(MIN_HOT_ROWS, mean_task_rows * HOT_SHARE_OF_TASK)
    )
    return [
        row["vendor_symbol"] for row in hot_symbols.select("vendor_symbol").collect()
    ]


def _years_before(as_of: date, years: int) -> Column:
    return add_months(lit(as_of), -12 * years)


def _with_forward_return(closes: DataFrame, horizon_rows: int) -> DataFrame:
    date_window = Window.partitionBy("vendor_symbol").orderBy("trade_date")
    with_end_close = closes.withColumns(
        {
            "end_date": lead("trade_date", horizon_rows).over(date_window),
            "end_close": lead("adj_close", horizon_rows).over(date_window),
        }
    )
    price_ratio = try_divide("end_close", "adj_close")
    return with_end_close.select(
        "vendor_symbol",
        "trade_date",
        "end_date",
        finite(price_ratio - 1).alias("ret_fwd_12m"),
    )
