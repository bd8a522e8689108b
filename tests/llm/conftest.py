"""Fixtures for building document DataFrames and loading the edge-case and sample corpora."""

from __future__ import annotations

import io
import pickle

import pytest
from pyspark.serializers import CloudPickleSerializer
from pyspark.sql.functions import create_map, lit

from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, SCHEMA, edge_case_rows
from tests.support import read_raw_rows


class _ExecutorUnpickler(pickle.Unpickler):
    def find_class(self, module, name):
        assert not module.startswith(
            "strata"
        ), f"executors would have to import {module} for {name}"
        # Broadcast variables can only be resolved on an executor, so stub out the lookup.
        return str if name == "_from_id" else super().find_class(module, name)


@pytest.fixture(autouse=True)
def tasks_carry_their_code(monkeypatch):
    """Fail the test if a task function cannot be unpickled on an executor without strata installed."""
    original_dumps = CloudPickleSerializer.dumps

    def dumps_and_validate(serializer, func):
        payload = original_dumps(serializer, func)
        _ExecutorUnpickler(io.BytesIO(payload)).load()
        return payload

    monkeypatch.setattr(CloudPickleSerializer, "dumps", dumps_and_validate)


@pytest.fixture
def documents(table):
    """Return a document DataFrame factory that adds columns whose names collide with the operators' columns."""

    def build_documents(rows):
        conflicting_columns = [
            lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES
        ]
        return table(rows, SCHEMA).select(
            "*", *conflicting_columns, create_map(lit("id"), "doc_id").alias("tags")
        )

    return build_documents


@pytest.fixture
def odd_docs(documents):
    return documents(edge_case_rows())


@pytest.fixture(scope="session")
def corpus_dir(sample_data):
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="session")
def sample_rows(corpus_dir):
    return [
        (row["doc_id"], row["text"], row["source"])
        for row in read_raw_rows(corpus_dir, "documents")
    ]
