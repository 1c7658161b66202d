"""Shared loading steps of the query plans: raw tables to typed inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.sources import ingest
from loglens.sources.tables import read_table


def lines(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def logs(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.logs(lines(spark, folder, "user_log_lines"))


def users(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.users(lines(spark, folder, "visitor_lines"))


def regions(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.regions(lines(spark, folder, "ip_region_lines"))


def subnets(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.subnets(lines(spark, folder, "subnet_lines"))


def access(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.access(lines(spark, folder, "access_log_lines"))


def articles(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.articles(lines(spark, folder, "article_lines"))
