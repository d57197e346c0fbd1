"""Tasks must run on machines that don't have the package."""

import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
SCRIPT = """
import sys, tempfile
sys.path.insert(0, sys.argv[1])  # for this process, not for the workers
from bitecast.session import build_session, checkpoint_dir
from bitecast.llm import (decontaminate, jaccard_join, lexical_search, licenses, ngram_score, personal_data,
                          substring_dedup, vector_search, warc)
spark = build_session("local[4]", 4)
checkpoint_dir(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
for query in (personal_data.personal_data, decontaminate.leaked_items, lexical_search.similar_documents,
              vector_search.nearest_vectors, jaccard_join.near_copies, licenses.license_statements,
              ngram_score.document_scores, substring_dedup.repeated_passages, warc.archived_pages):
    assert query(spark, sys.argv[2]).count() > 0, query
print("all ran")
"""


def test_queries_without_the_package_on_workers(sf001, tmp_path):
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", SCRIPT, ROOT, sf001], cwd=tmp_path, env=env, capture_output=True, text=True)
    assert "all ran" in done.stdout, done.stderr[-3000:]
