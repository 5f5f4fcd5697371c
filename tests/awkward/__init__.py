"""Synthetic raw tables for edge-case tests: nulls, ties, boundary values and deliberately malformed data."""

from tests.awkward.files import LANDED_FILES
from tests.awkward.pages import PORTAL_PAGES
from tests.awkward.records import RECORD_TABLES
from tests.awkward.responses import API_RESPONSES

TABLES = RECORD_TABLES | {
    "api_responses": API_RESPONSES,
    "landed_files": LANDED_FILES,
    "portal_pages": PORTAL_PAGES,
}
