"""paddock: a Spark-native lakehouse for motor-racing results.

The package ingests dated drops of a racing results feed against declared
schemas, keeps processed dimension and fact tables current (snapshot
overwrites and keyed upserts), maintains presentation marts incrementally
(race results, season standings, era-neutral scores) and answers dominance
and race-analysis questions, all as DataFrame / Spark SQL plans.

Sub-packages
------------
sources    declared schemas, raw drop readers, external SQL tables
functions  column expressions (names, timestamps, scores, audit stamps)
operators  reusable DataFrame operators: dedup, key checks, merges, ranks,
           table storage with staged, resumable partition overwrites
plans      the jobs: ingestion, marts, refreshes, replays and analytics
streaming  Structured Streaming variants of the loads and live reports
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
