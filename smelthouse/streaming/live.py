"""Start a stream by name, given a warehouse and a landing directory."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from smelthouse.plans.model import StoredModel
from smelthouse.sources.schemas import CUSTOMER_FEED, SALES, SALES_FEED
from smelthouse.storage.warehouse import Warehouse
from smelthouse.streaming import sales
from smelthouse.streaming.customers import LateCustomerJoin, LatestCustomers
from smelthouse.streaming.inputs import read_feed
from smelthouse.streaming.summaries import DailySales, FeedQuality

STREAM_NAMES = (
    "load_sales_files",
    "clean_loaded_sales",
    "sales_dedupe",
    "fact_sales",
    "daily_sales",
    "feed_quality",
    "latest_customers",
    "customer_wait",
)


def start_stream(
    name: str, warehouse: Warehouse, landing_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start or resume a stream that reads `<landing_dir>/<source or feed>` and loads its dimensions from gold."""

    def open_feed(feed_name: str) -> DataFrame:
        return read_feed(warehouse.spark, f"{landing_dir}/{feed_name}", feed_name)

    match name:
        case "load_sales_files":
            return sales.load_sales_files(warehouse, f"{landing_dir}/{SALES}", every)
        case "clean_loaded_sales":
            return sales.clean_loaded_sales(warehouse, every)
        case "sales_dedupe":
            return sales.append_deduplicated_lines(
                warehouse, open_feed(SALES_FEED), every
            )
        case "fact_sales":
            return sales.append_facts(
                warehouse,
                open_feed(SALES_FEED),
                StoredModel(warehouse).fact_keys,
                every,
            )
        case "daily_sales":
            return DailySales(
                warehouse, StoredModel(warehouse).customer_countries
            ).start(open_feed(SALES_FEED), every)
        case "feed_quality":
            return FeedQuality(warehouse).start(open_feed(SALES_FEED), every)
        case "latest_customers":
            return LatestCustomers(warehouse).start(open_feed(CUSTOMER_FEED), every)
        case "customer_wait":
            customer_join = LateCustomerJoin(
                warehouse, StoredModel(warehouse).customer_ids
            )
            return customer_join.start(
                open_feed(SALES_FEED), open_feed(CUSTOMER_FEED), every
            )
    raise KeyError(f"no stream is called {name!r}; there are {', '.join(STREAM_NAMES)}")
