import threading
import time

from tests.support import to_sorted_tuples
from tillhouse.enrichment.service import ThrottleConfig, fetch_replies


def test_worker_thread_is_reused_until_request_times_out(spark, folder):
    def lookup(key):
        thread = threading.current_thread()
        thread.calls = getattr(thread, "calls", 0) + 1
        if thread.calls == 4:
            time.sleep(3)
        return thread.calls, key

    requests_df = spark.range(7).selectExpr("string(id) AS request_key")
    responses_df = fetch_replies(
        requests_df, lookup, folder, ThrottleConfig(pause=0, timeout=2, callers=1)
    )
    successful_df = responses_df.where("response_body = request_key").select(
        "http_status"
    )
    assert to_sorted_tuples(successful_df) == [(1,), (1,), (2,), (2,), (3,), (3,)]
    assert responses_df.where("failed").count() == 1
