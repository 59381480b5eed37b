"""SQL reference queries for :mod:`rackrank.plans.transactions`."""

from rackrank.plans.common_sql import INDEXED_CUSTOMERS, LOG

_MIN_PRICE = "(SELECT min(price) FROM purchases WHERE isfinite(price))"
_MAX_PRICE = "(SELECT max(price) FROM purchases WHERE isfinite(price))"

SCALED_PRICE = f"""
CASE WHEN isfinite(price) THEN if({_MAX_PRICE} = {_MIN_PRICE}, 0, (price - {_MIN_PRICE}) / ({_MAX_PRICE} - {_MIN_PRICE})) END"""

EPOCH_SECONDS = "(t_dat - DATE '1970-01-01')::DOUBLE * 86400"

PREPARE_TRANSACTIONS = f"""WITH {LOG}, {INDEXED_CUSTOMERS}
SELECT row_no, {EPOCH_SECONDS} AS epoch_seconds, customer_ordinal, article_id,
    {SCALED_PRICE} AS price, sales_channel, 1::DOUBLE AS interaction
FROM log JOIN dictionary USING (customer_id)"""

EXPORT_INTERACTION_FILE = f"""
SELECT customer_ordinal::VARCHAR AS customer_id, article_id::VARCHAR AS article_id,
    epoch_seconds AS t_dat
FROM ({PREPARE_TRANSACTIONS})"""
