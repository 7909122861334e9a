"""Access log and word queries against their reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from contrail.plans import weblogs as wq
from contrail.plans import weblogs_sql as wsql
from contrail.plans import words as tq
from contrail.plans import words_sql as tsql
from tests.compare import assert_same_rows, duck_rows, spark_rows

CASES = [
    (wq.ingest_access_log, wsql.INGEST_ACCESS_LOG),
    (wq.content_size_stats, wsql.CONTENT_SIZE_STATS),
    (wq.response_code_counts, wsql.RESPONSE_CODE_COUNTS),
    (wq.requests_by_ip, wsql.REQUESTS_BY_IP),
    (wq.endpoint_counts, wsql.ENDPOINT_COUNTS),
    (wq.frequent_ips, wsql.FREQUENT_IPS),
    (wq.top_endpoints, wsql.TOP_ENDPOINTS),
    (wq.top_endpoints_as_coded, wsql.TOP_ENDPOINTS_AS_CODED),
    (tq.tokenize_lines, tsql.TOKENIZE_LINES),
    (tq.word_counts, tsql.WORD_COUNTS),
    (tq.seeded_word_counts, tsql.SEEDED_WORD_COUNT_JOB),
]


@pytest.mark.parametrize("query,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf01, duck_sf01, query, reference):
    assert_same_rows(spark_rows(query(spark, sf01)), duck_rows(duck_sf01, reference))
