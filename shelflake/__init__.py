"""Bronze, silver and gold layers for retail sales and inventory data on Apache Spark."""

import logging

logging.getLogger(__name__).addHandler(logging.NullHandler())
