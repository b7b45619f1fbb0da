"""End-to-end jobs, one function per published result.

Every job takes a SparkSession and the folder holding the lake's tables
(`{folder}/{table}.parquet`) and returns a DataFrame; jobs that publish
layers also take an output folder, defaulting to a fresh folder under the
session's shared checkpoint folder.
"""
