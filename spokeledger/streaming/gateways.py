"""Gateway payment totals from a trade stream with at-least-once delivery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, when
from pyspark.sql.streaming import StreamingQuery

from spokeledger import rules
from spokeledger.functions.columns import alias_columns, all_not_null
from spokeledger.functions.numbers import cast_money, money_total
from spokeledger.operators.running import running_total
from spokeledger.plans.gateways import filter_gateway_trades
from spokeledger.storage.files import cached
from spokeledger.storage.merges import add_up, fold_into
from spokeledger.storage.versioned import LoadId
from spokeledger.streaming.base import StoredStream

_KEY = ["gateway", "day", "city_id"]


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears (update mode).

    ``dropDuplicates`` would shuffle every duplicate of a row to a single task. An aggregation
    combines duplicates before the shuffle; a row is new if its first and last batch are the same.
    """
    return (
        stream.withColumn("batch_time", current_timestamp())
        .groupBy(*stream.columns)
        .agg(*alias_columns(is_new=F.min("batch_time") == F.max("batch_time")))
        .filter("is_new")
        .drop("is_new")
    )


def _with_running_net(totals: DataFrame) -> DataFrame:
    net = running_total(col("paid") - col("refunded"), "gateway", "city_id")
    return add_up(totals, _KEY).withColumn("net_to_date", cast_money(net))


class GatewayTotalsStream(StoredStream):
    """Aggregates payments and refunds per gateway, day and city, with a running net total.

    Every trade stays in Spark's state store, so duplicates are detected however late they arrive.
    """

    STREAMED = ("trades",)

    def start(self, trades: DataFrame) -> StreamingQuery:
        """Start the streaming query on ``trades``."""
        gateway_trades = filter_gateway_trades(
            trades.filter(all_not_null("trade_time"))
        )
        trade_events = gateway_trades.withColumn(
            "gateway", rules.gateway_name()
        ).select("trade_id", *_KEY, "status", "account_pay_amount")
        return self._start(deduplicate_stream(trade_events), self._store)

    def result(self) -> DataFrame:
        """Return one row per gateway, day and city with at least one trade."""
        return self._table("totals").read()

    def _store(self, trades: DataFrame, load_id: LoadId) -> None:
        amount = col("account_pay_amount")
        aggregations = alias_columns(
            paid=money_total(when(rules.is_success(), amount)),
            refunded=money_total(when(rules.is_refund(), amount)),
        )
        # Evaluate the batch even if it was already written, since that commits the streaming state.
        with cached(trades.groupBy(*_KEY).agg(*aggregations)) as totals:
            fold_into(self._table("totals"), totals, _with_running_net, load_id)
