"""The batch jobs that carry reports from workbooks through the lake's zones to the warehouse."""
