"""Driver memory cleanup after multi-step jobs."""

from __future__ import annotations

import logging

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

logger = logging.getLogger(__name__)


def release_memory(spark: SparkSession) -> None:
    """Trigger garbage collection in the driver JVM and, if supported, trim its native heap.

    Spark cleans up a finished job's shuffle files and broadcasts only after their plans are garbage
    collected, which can take half an hour. Compiling the code for many plans also leaves the C
    allocator holding a few hundred megabytes, which count against a container's memory limit.
    """
    jvm = spark._jvm
    new_array = spark.sparkContext._gateway.new_array
    jvm.System.gc()
    invoke_args = new_array(jvm.Object, 4)
    invoke_args[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    invoke_args[1] = "systemTrimNativeHeap"
    # The MBean server's class is not public, so look up the method on its interface.
    methods = jvm.Class.forName("javax.management.MBeanServer").getDeclaredMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    mbean_server = jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
    try:
        invoke_method.invoke(mbean_server, invoke_args)
    except Py4JError:
        logger.debug("this JVM cannot trim its native heap", exc_info=True)
