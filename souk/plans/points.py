"""Daily loyalty points over the stored tables, and the persistent points ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souk.operators import rewards as R
from souk.plans import DEFAULT_ACCRUAL_END, DEFAULT_ACCRUAL_START, DEFAULT_AS_OF
from souk.schemas import CUSTOMERS, ORDERS, PAYMENTS
from souk.session import new_work_dir
from souk.sources.tables import read_entity
from souk.sources.versioned import BatchLog, VersionedTable

LEDGER_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("points", T.LongType()),
    T.StructField("award_date", T.DateType()),
])


def reward_eligible_orders(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Orders delivered exactly ten whole days before as_of."""
    return R.eligible_orders(read_entity(spark, data_dir, ORDERS), as_of)


def payment_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points of every payment row."""
    return R.payment_points(read_entity(spark, data_dir, PAYMENTS))


def reward_points_earned(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Points each customer earns on as_of's run."""
    return R.points_earned(read_entity(spark, data_dir, ORDERS),
                           read_entity(spark, data_dir, PAYMENTS), as_of)


def _awards(spark, data_dir, as_of):
    return reward_points_earned(spark, data_dir, as_of)


def reward_balances(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                    root: str | None = None) -> DataFrame:
    """Every customer's balance after as_of's run; writes a new customers table version.

    With the `root` of an earlier run, the points come on top of the balances that it left.
    """
    table = VersionedTable(spark, f"{root or new_work_dir(spark, 'balances')}/customers")
    customers = table.read_over(read_entity(spark, data_dir, CUSTOMERS), "customer_id")
    table.commit(R.apply_awards(customers, _awards(spark, data_dir, as_of)))
    return table.read().select("customer_id", "reward_points")


def reward_balances_literal(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The single-statement update taken literally: customers without an award get null."""
    return R.apply_awards(read_entity(spark, data_dir, CUSTOMERS),
                          _awards(spark, data_dir, as_of), no_award="null").select("customer_id", "reward_points")


def points_change_feed(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Customer update events ('u', balance before and after) of as_of's run."""
    return R.balance_changes(read_entity(spark, data_dir, CUSTOMERS),
                             _awards(spark, data_dir, as_of))


class PointsLedger:
    """Awards paid so far, one row per order, as committed append-only batches."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.log = BatchLog(spark, root)

    def read(self) -> DataFrame:
        return self.log.read("ledger", LEDGER_SCHEMA).drop("batch")

    def accrue(self, orders: DataFrame, payments: DataFrame, start, end) -> DataFrame:
        """Pay the daily runs from start to end; orders already in the ledger are skipped.

        Returns the rows newly paid by this call. Rerunning any day or range, or running
        days in any order, adds nothing twice, because each order has one award day and
        the anti join drops what an earlier call committed.
        """
        due = R.range_awards(orders, payments, start, end)
        new = due.join(self.read().select("order_id"), "order_id", "left_anti")
        batch_id = self.log.next_batch()
        new = new.select([F.col(f.name).cast(f.dataType) for f in LEDGER_SCHEMA.fields])
        if not self.log.commit(batch_id, {"ledger": new}):
            raise RuntimeError(f"another run has committed batch {batch_id}; no points were paid")
        return self.log.read("ledger", LEDGER_SCHEMA, since=batch_id).drop("batch")


def accrue(spark: SparkSession, data_dir: str, start, end, root: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Pay the daily runs from start to end; the ledger and the customers table after them.

    The balances are the stored ones plus all points of the ledger. So an order's points reach a
    balance exactly once, also after a run that stopped between the two tables.
    """
    root = root or new_work_dir(spark, "points")
    ledger = PointsLedger(spark, f"{root}/ledger")
    ledger.accrue(read_entity(spark, data_dir, ORDERS), read_entity(spark, data_dir, PAYMENTS), start, end)
    customers = VersionedTable(spark, f"{root}/customers")
    customers.commit(R.ledger_balances(read_entity(spark, data_dir, CUSTOMERS), ledger.read()))
    return ledger.read(), customers.read()


def reward_daily_accrual(spark: SparkSession, data_dir: str, start=DEFAULT_ACCRUAL_START,
                         end=DEFAULT_ACCRUAL_END, root: str | None = None) -> DataFrame:
    """The points ledger after accruing every day from start to end; balances follow it."""
    return accrue(spark, data_dir, start, end, root)[0]


def reward_accrual_balances(spark: SparkSession, data_dir: str, start=DEFAULT_ACCRUAL_START,
                            end=DEFAULT_ACCRUAL_END, root: str | None = None) -> DataFrame:
    """Every customer's balance after accruing every day from start to end."""
    return accrue(spark, data_dir, start, end, root)[1].select("customer_id", "reward_points")


def points_statement(spark: SparkSession, data_dir: str, start=DEFAULT_ACCRUAL_START,
                     end=DEFAULT_ACCRUAL_END, root: str | None = None) -> DataFrame:
    """Per customer and day with an award: the points of that day and the balance after it."""
    ledger, _ = accrue(spark, data_dir, start, end, root)
    return R.points_statement(read_entity(spark, data_dir, CUSTOMERS), ledger)
