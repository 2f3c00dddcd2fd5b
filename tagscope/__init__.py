"""Tag analytics for an editorially tagged app catalog, built on Spark.

The package turns a catalog (``apps``), tag links (``tlink``), usage counters
(``tracking``), catalog crawls (``app_crawls``) and the editors' spreadsheets
into four maintained tables:

* ``editor_tags`` -- each app once, on the first day editors tagged it enough,
  with its catalog values and seven-day funnel after tagging;
* ``editor_tag_report`` -- per day and editor, apps admitted by type and rating;
* ``segment_metrics`` -- six overlapping segments of each day's cohort;
* ``download_trends`` -- the first day each app was seen at each download milestone.

Layout: ``functions`` holds column expressions, ``operators`` pure
DataFrame-to-DataFrame steps, ``sources`` readers, ingest jobs and the table
store, ``plans`` the runnable jobs and ``streaming`` the incremental variants.
"""

from tagscope.config import TagConfig, DEFAULT_CONFIG

__all__ = ["TagConfig", "DEFAULT_CONFIG"]
