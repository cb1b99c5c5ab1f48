"""Stored study tables: laws, a stop with a resume, and a change of the sources."""

import os
import shutil

import pytest

from casewise.catalogue import Catalogue
from casewise.plans import study
from casewise.plans.cohort import BUILD_COHORT_SQL, build_cohort
from tests.helpers import data_dir


@pytest.fixture
def folder(tmp_path):
    return shutil.copytree(data_dir("sf0.001"), tmp_path / "tables").as_posix()


def test_reading_what_was_never_published(spark, folder):
    with pytest.raises(LookupError):
        Catalogue(spark, folder).read("cohort")
