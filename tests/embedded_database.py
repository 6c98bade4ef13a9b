"""A temporary SQL database for experiments and tests, using the Derby engine bundled with Spark.

It is embedded in the JVM, with no server or port. Only that JVM can access it, so it requires
local mode; on a cluster, pass ``Database`` the URL of an external database.
"""

from tickloom.schemas import STRING

# Tuned for bulk loads. Concurrent writes to one table are faster with table locks than row locks.
_ENGINE_SETTINGS = {
    "derby.system.durability": "test",
    "derby.storage.pageSize": "32768",
    "derby.storage.pageCacheSize": "2000",
    "derby.storage.logBufferSize": "1048576",
    "derby.storage.logSwitchInterval": "128000000",
    "derby.storage.checkpointInterval": "128000000",
    "derby.storage.rowLocking": "false",
    "derby.storage.indexStats.auto": "false",
    "derby.locks.waitTimeout": "-1",
}
_CLEAN_SHUTDOWN_SQLSTATE = "08006"
