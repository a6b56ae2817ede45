"""The sentiment-and-prediction signal rule, replayed per ticker with windows.

Bars are one row per (ticker, month-end date), so every per-ticker window holds at
most one row per research month; the work is partitioned by ticker across the
cluster instead of replayed bar by bar.

Rule: enter long when sentiment > s and prediction > r; exit when sentiment < -s
or prediction < -r (strict).  With s, r >= 0 the two never hold together, so the
position is the last signal seen.  Orders fill at the next bar's price; a trade
commits ``fraction`` of current cash, pays ``commission`` on both legs, and trades
compound: value = cash x prod(growth of closed trades) x (mark of the open one).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

START_CASH = 100_000.0
FRACTION = 0.95
COMMISSION = 0.001


def _w():
    return Window.partitionBy("stock_ticker").orderBy("date")


def _running():
    return _w().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _whole():
    return Window.partitionBy("stock_ticker").orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def bars(rows: DataFrame, price: str = "prc", prediction: str = "ret_12_1", sentiment: str = "sentiment") -> DataFrame:
    """One bar per (ticker, date): mean non-null price, prediction and sentiment.

    Keys without a price are dropped, so a ticker's bars may skip months.
    """
    g = rows.groupBy("stock_ticker", "date").agg(
        F.avg(price).alias("price"),
        F.avg(prediction).alias("predicted_return"),
        F.avg(sentiment).alias("sentiment"),
    )
    return g.filter(F.col("price").isNotNull())


def trade_signals(bar: DataFrame, s: float = 0.0, r: float = 0.0) -> DataFrame:
    """entry and exit flags; a null operand makes its comparison false."""
    if s < 0 or r < 0:
        raise ValueError("signal thresholds must be non-negative")
    sent, pred = F.col("sentiment"), F.col("predicted_return")
    entry = F.coalesce(sent > s, F.lit(False)) & F.coalesce(pred > r, F.lit(False))
    exit_ = F.coalesce(sent < -s, F.lit(False)) | F.coalesce(pred < -r, F.lit(False))
    return bar.withColumn("entry", entry).withColumn("exit", exit_)


def position_state(signals: DataFrame) -> DataFrame:
    """Long (1) or flat (0) after each bar: the last entry or exit seen, else flat."""
    mark = F.when(F.col("entry"), F.lit(1)).when(F.col("exit"), F.lit(0))
    pos = F.coalesce(F.last(mark, ignorenulls=True).over(_running()), F.lit(0))
    return signals.withColumn("position", pos.cast("int"))


def trade_ledger(
    positions: DataFrame, fraction: float = FRACTION, commission: float = COMMISSION
) -> DataFrame:
    """One row per filled entry: signal, fills, exit (null while open) and net return."""
    w = _w()
    prev = F.coalesce(F.lag("position").over(w), F.lit(0))
    step = positions.select(
        "stock_ticker",
        "date",
        "price",
        "position",
        prev.alias("prev"),
        F.lead("date").over(w).alias("next_date"),
        F.lead("price").over(w).alias("next_price"),
        F.last("price").over(_whole()).alias("last_price"),
    )
    entry_sig = (F.col("prev") == 0) & (F.col("position") == 1)
    exit_sig = (F.col("prev") == 1) & (F.col("position") == 0)
    step = step.withColumn("entry_sig", entry_sig).withColumn("exit_sig", exit_sig)
    step = step.withColumn("trade_no", F.sum(F.col("entry_sig").cast("int")).over(_running()))
    g = step.filter(F.col("trade_no") > 0).groupBy("stock_ticker", "trade_no").agg(
        F.max(F.when(F.col("entry_sig"), F.struct("date", "price", "next_date", "next_price"))).alias("e"),
        F.max(F.when(F.col("exit_sig"), F.struct("date", "next_date", "next_price"))).alias("x"),
        F.max("last_price").alias("last_price"),
    )
    filled = g.filter(F.col("e.next_date").isNotNull())
    exit_date = F.col("x.next_date")
    exit_price = F.when(exit_date.isNotNull(), F.col("x.next_price"))
    mark = F.when(exit_date.isNotNull(), exit_price * (1 - commission)).otherwise(F.col("last_price"))
    gain = F.lit(fraction) * (mark - F.col("e.next_price") * (1 + commission))
    growth = F.lit(1.0) + F.try_divide(gain, F.col("e.price"))  # null for a zero price
    return filled.select(
        "stock_ticker",
        F.col("trade_no").cast("int"),
        F.col("e.date").alias("signal_date"),
        F.col("e.price").alias("signal_price"),
        F.col("e.next_date").alias("entry_date"),
        F.col("e.next_price").alias("entry_price"),
        exit_date.alias("exit_date"),
        exit_price.alias("exit_price"),
        exit_date.isNull().alias("is_open"),
        (growth - 1).alias("net_return"),
    )


def equity_curve(
    bar: DataFrame,
    ledger: DataFrame,
    cash: float = START_CASH,
    fraction: float = FRACTION,
    commission: float = COMMISSION,
) -> DataFrame:
    """Account value per bar and the ticker's final value."""
    exits = ledger.filter(F.col("exit_date").isNotNull()).select(
        "stock_ticker", F.col("exit_date").alias("date"), (F.col("net_return") + 1).alias("g_exit")
    )
    entries = ledger.select("stock_ticker", F.col("entry_date").alias("date"), F.col("trade_no").alias("entered"))
    b = bar.select("stock_ticker", "date", "price").join(exits, ["stock_ticker", "date"], "left").join(
        entries, ["stock_ticker", "date"], "left"
    )
    b = b.withColumn("closed", F.product(F.coalesce("g_exit", F.lit(1.0))).over(_running())).withColumn(
        "current", F.max("entered").over(_running())
    )
    open_info = ledger.select(
        "stock_ticker",
        F.col("trade_no").alias("current"),
        F.col("entry_price").alias("op_entry"),
        F.col("signal_price").alias("op_signal"),
        F.col("exit_date").alias("op_exit"),
    )
    b = b.join(open_info, ["stock_ticker", "current"], "left")
    is_open = F.col("op_entry").isNotNull() & (F.col("op_exit").isNull() | (F.col("date") < F.col("op_exit")))
    mark = F.when(
        is_open,
        F.lit(1.0) + F.try_divide(F.lit(fraction) * (F.col("price") - F.col("op_entry") * (1 + commission)), F.col("op_signal")),
    ).otherwise(F.lit(1.0))
    valued = b.select("stock_ticker", "date", (F.lit(cash) * F.col("closed") * mark).alias("value"))
    return valued.withColumn("final_value", F.last("value").over(_whole()))


def bar_returns(equity: DataFrame) -> DataFrame:
    """value / previous bar's value - 1 per ticker (null on the first bar)."""
    prev = F.lag("value").over(_w())
    return equity.select("stock_ticker", "date", (F.try_divide(F.col("value"), prev) - 1).alias("ret"))


def backtest_summary(bar: DataFrame, ledger: DataFrame, equity: DataFrame) -> DataFrame:
    """Per ticker with bars: number of filled trades and the final account value."""
    n = ledger.groupBy("stock_ticker").agg(F.count(F.lit(1)).alias("n_trades"))
    fv = equity.groupBy("stock_ticker").agg(F.max("final_value").alias("final_value"))
    return fv.join(n, "stock_ticker", "left").select(
        "stock_ticker", F.coalesce("n_trades", F.lit(0)).cast("int").alias("n_trades"), "final_value"
    )
