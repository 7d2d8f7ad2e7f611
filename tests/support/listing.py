"""A valid sample app page and a minimal crawl that links to it."""

from datetime import datetime
from pathlib import Path

from tests.support.tables import write_tables

PAGE = """
<div id="main_content"><div class="infotiles">
  <div tooltip="App Size.">3 MB</div> <a tooltip="app size">4 MB</a> <span tooltip="Skipped">x</span>
  <div tooltip="Date">today</div> <div tooltip="">?</div> <div tooltip="Fetch id">7</div>
</div></div>
<ul class="app-changelog">
  <li><span class="app-changelog-date">Feb 1, 2020</span><span class="app-changelog-type">Installs</span>
      <span class="app-changelog-description">100+ installs</span></li>
  <li><span class="app-changelog-date">Jan 1, 2020</span><span class="app-changelog-type">New</span>
      <span class="app-changelog-description">Version 1.0 in <a>Tools</a> for free</span></li>
</ul>
<div id="ratinghistory"><div class="table-div">
  <div class="app-ratings-cell-stars"><img src="yellow.png"><img src="yellow.png"><img src="grey.png"></div>
  <div class="app-ratings-cell-votes"> 1,204 </div> <div class="app-ratings-cell-stars"><img alt="unpaired"></div>
</div></div>
<script>var ratingHistoryData = [{values:[['2020-01-01',4.5]]}];</script>
"""


def write_one_page_crawl(
    base_dir: Path, html: str = PAGE, links: int = 1, flag: str = "enable"
) -> str:
    base_url = "https://stats.example"
    fetched_at = datetime(2024, 1, 1)
    developer_html = (
        '<a class="row dev-page-table-app-link" href="/app/notes">Notes</a>' * links
    )
    return write_tables(
        base_dir / "crawl",
        watchlist=[(1, 1, "https://store.example/developer?id=Acme", flag, None)],
        developer_pages=[
            (1, 1, f"{base_url}/dev/Acme/", None, fetched_at, developer_html)
        ],
        app_pages=[
            (
                2,
                1,
                f"{base_url}/app/notes",
                f"{base_url}/app/com.notes",
                fetched_at,
                html,
            )
        ],
    )
