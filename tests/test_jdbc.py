"""JDBC round trip with an embedded in-memory Derby database (no server, no port)."""

import uuid

from tasadora.operators.history import clean_history
from tasadora.sources.history_files import pending_files
from tasadora.sources.jdbc import append_jdbc, read_jdbc
from tasadora.sources.tables import read_table

DRIVER = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_manifest_and_history_over_jdbc(spark, sf001):
    url = f"jdbc:derby:memory:tasadora_{uuid.uuid4().hex[:8]};create=true"
    manifest = read_table(spark, sf001, "manifest")
    log = read_table(spark, sf001, "load_log")
    append_jdbc(manifest, url, "MANIFEST", DRIVER)
    append_jdbc(log, url, "LOAD_LOG", DRIVER)
    db_manifest = read_jdbc(spark, url, "MANIFEST", DRIVER).toDF(*manifest.columns)
    db_log = read_jdbc(spark, url, "LOAD_LOG", DRIVER).toDF(*log.columns)
    assert sorted(pending_files(db_manifest, db_log).collect()) == \
        sorted(pending_files(manifest, log).collect())
    raw = read_table(spark, sf001, "raw_listings")
    rows = clean_history(raw)
    append_jdbc(rows, url, "HISTORY", DRIVER)
    assert read_jdbc(spark, url, "HISTORY", DRIVER).count() == rows.count()
