import subprocess
import sys
from pathlib import Path

APPLICATION_SCRIPT = """
import sys

from tallyhouse.session import build_session
from tallyhouse.sources.scratch import materialize

spark = build_session("local[1]", {"spark.checkpoint.dir": sys.argv[1]})
materialize(spark.range(3)).write.parquet(sys.argv[1] + "/result")
"""


def test_application_exit_keeps_output_and_removes_intermediate_data(tmp_path):
    # The JVM inherits the captured output pipes, so this call also waits for the JVM to exit.
    subprocess.run(
        [sys.executable, "-c", APPLICATION_SCRIPT, str(tmp_path)],
        cwd=Path(__file__).parents[1],
        capture_output=True,
        check=True,
        timeout=300,
    )
    assert list(tmp_path.glob("result/*.parquet")) and not list(tmp_path.glob("step-*"))
