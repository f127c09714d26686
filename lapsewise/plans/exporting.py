"""Export the order history to a topic to populate or rebuild the stream layer."""

import logging

from pyspark.sql import DataFrame

from lapsewise.operators.events import encode_orders
from lapsewise.sources.topics import Topic

log = logging.getLogger(__name__)


def export_orders(orders: DataFrame, topic: Topic) -> int:
    """Publish all orders with a customer id, in sequence per customer, and return the count."""
    n_sent = topic.publish(encode_orders(orders))
    log.info("sent %d order messages", n_sent)
    return n_sent
