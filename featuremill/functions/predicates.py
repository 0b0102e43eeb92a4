"""Row predicates shared by the transaction aggregates.

Comparisons are exact and case-sensitive: 'y', 'd' or ' US' are not the
flag values.  A NULL never satisfies a predicate, so an unknown country is
not international.  NaN compares greater than every number in Spark, so a
NaN amount counts as high; exactly the threshold does not.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Flag values and defaults of the transaction rules: P2P flag 1, Zelle flag 'Y',
# debit 'D', credit 'C', high amounts above 10000.0, home country 'US'.
P2P_FLAG = 1
ZELLE_FLAG = "Y"
DEBIT_CODE = "D"
CREDIT_CODE = "C"
HIGH_AMOUNT_THRESHOLD = 10000.0
HOME_COUNTRY = "US"


@dataclass(frozen=True)
class TransactionRules:
    high_amount_threshold: float = HIGH_AMOUNT_THRESHOLD
    home_country: str = HOME_COUNTRY

    def is_p2p(self) -> Column:
        return F.col("is_p2p_transaction") == F.lit(P2P_FLAG)

    def is_zelle(self) -> Column:
        return F.col("is_zelle_transaction") == F.lit(ZELLE_FLAG)

    def is_debit(self) -> Column:
        return F.col("debit_credit_indicator") == F.lit(DEBIT_CODE)

    def is_credit(self) -> Column:
        return F.col("debit_credit_indicator") == F.lit(CREDIT_CODE)

    def is_high_amount(self) -> Column:
        return F.col("amount") > F.lit(float(self.high_amount_threshold))

    def is_international(self) -> Column:
        country = F.col("transaction_origin_country")
        return country.isNotNull() & (country != F.lit(self.home_country))


DEFAULT_RULES = TransactionRules()
