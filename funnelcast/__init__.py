"""funnelcast: conversion-funnel and A/B-experiment analytics as Spark DataFrame jobs.

The library turns page-visit tables into user journeys, step drop-off and segment
breakdowns, and turns an exposure log into clean one-row-per-user experiment results,
sample-ratio checks, two-proportion tests, lifts with intervals, subgroup effects,
projected impact and a ship decision, with declarative data-quality checks along the way.

Sub-packages:

* ``sources``    - declared input schemas, table readers, CSV scan, mart sinks
* ``functions``  - column expressions (safe percentages, rounding, tail probabilities, labels)
* ``operators``  - DataFrame -> DataFrame building blocks (staging, funnel, assignment,
                   inference, quality)
* ``plans``      - multi-step jobs: mart builds, incremental merges, daily readouts
* ``streaming``  - Structured Streaming versions of the incremental jobs
* ``jobs``       - one ``(spark, root)`` function per report, reading the raw tables under ``root``
"""

__version__ = "0.1.0"
