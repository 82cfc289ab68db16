"""Jobs that write to the lake. Each processes any number of months in one Spark plan and is safe to rerun."""
