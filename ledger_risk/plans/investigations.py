"""Investigation jobs that identify suspicious patterns, counterparties and networks."""

from pyspark.sql import DataFrame, SparkSession

from ledger_risk.operators import networks, patterns
from ledger_risk.sources.tables import LABELS, TRANSACTIONS


def structuring_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 accounts per split by rate of round-amount transactions."""
    return patterns.structuring_watchlist(TRANSACTIONS.read(spark, data_dir))


def quick_transfer_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each account's 24-hour window with the most distinct transfer recipients."""
    return patterns.quick_transfer_fanout(TRANSACTIONS.read(spark, data_dir))


def pass_through_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each account's cash deposits transferred or withdrawn within a day."""
    return patterns.pass_through_accounts(TRANSACTIONS.read(spark, data_dir))


def mutual_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account pairs with reciprocal transfers and total the amounts in each direction."""
    return patterns.mutual_transfers(TRANSACTIONS.read(spark, data_dir))


def counterparty_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each counterparty's transaction volume and exposure to known fraudsters."""
    txns = TRANSACTIONS.read(spark, data_dir)
    labels = LABELS.read(spark, data_dir)
    return patterns.counterparty_exposure(txns, labels)


def transfer_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the transfer graph, with their sizes and split counts."""
    return networks.transfer_networks(TRANSACTIONS.read(spark, data_dir))


def fraud_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's distance in transfer hops from the nearest known fraudster."""
    txns = TRANSACTIONS.read(spark, data_dir)
    labels = LABELS.read(spark, data_dir)
    return networks.fraud_proximity(txns, labels)
