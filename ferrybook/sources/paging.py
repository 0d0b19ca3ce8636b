"""Pagination strategies that derive the next page token from an API response."""

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any, NoReturn
from urllib.parse import parse_qs
from xml.etree import ElementTree

from ferrybook.functions.documents import SOAP_RESULT_PATHS

Envelope = Mapping[str, Any]


def _reject_json_constant(name: str) -> NoReturn:
    raise ValueError(f"{name} is not JSON")


def json_envelope(body: str) -> Envelope:
    """Parse the top-level fields of a JSON page. Raises ``ValueError`` if the body is malformed."""
    document = json.loads(body, parse_constant=_reject_json_constant)
    return document if isinstance(document, dict) else {}


def xml_envelope(body: str) -> Envelope:
    """Map the local name of each child of an XML result to its text, unwrapping any SOAP envelope.

    Raises ``ValueError`` if the body is malformed or the envelope has no result, such as a SOAP fault.
    """
    try:
        result = ElementTree.fromstring(body)
    except ElementTree.ParseError as error:
        raise ValueError(str(error)) from error
    if result.find("{*}Body") is not None:
        candidates = (
            result.find("/".join(f"{{*}}{tag}" for tag in path))
            for path in SOAP_RESULT_PATHS
        )
        if (
            result := next(
                (element for element in candidates if element is not None), None
            )
        ) is None:
            raise ValueError("The envelope holds no result")
    return {child.tag.rpartition("}")[2]: child.text for child in result}


@dataclass(frozen=True)
class PaginationStrategy:
    """Defines the page token request parameter and how to derive the next token from a page and its number."""

    token_parameter: str
    next_token: Callable[[Envelope, int], str | None]
    envelope: Callable[[str], Envelope] = json_envelope

    def token_after(self, body: str, page_no: int) -> str | None:
        """Return the next page token, or None on the last page. Raises ``ValueError`` if the page cannot be parsed."""
        return self.next_token(self.envelope(body), page_no)


def _is_non_empty_list(value: Any) -> bool:
    return isinstance(value, list) and len(value) > 0


def _next_offset(page: Envelope, page_no: int) -> str | None:
    links = page.get("links")
    next_url = links.get("next") if isinstance(links, dict) else None
    if not _is_non_empty_list(page.get("data")) or not isinstance(next_url, str):
        return None
    query = next_url.partition("#")[0].partition("?")[2]
    return parse_qs(query).get("page[offset]", [None])[0]


def _next_cursor(page: Envelope, page_no: int) -> str | None:
    if page_no == 1 and not _is_non_empty_list(page.get("contacts")):
        return None
    cursor = page.get("vid-offset")
    return str(cursor) if cursor and cursor != "0" else None


def _next_locator(page: Envelope, page_no: int) -> str | None:
    locator = page.get("queryLocator")
    return str(locator) if locator and str(page.get("done")).lower() != "true" else None


def _next_keyset_token(page: Envelope, page_no: int) -> str | None:
    if not _is_non_empty_list(page.get("data")):
        return None
    try:
        last_record = page["data"][-1]
        return f"{last_record['attributes']['updatedAt']},{last_record['id']}"
    except (KeyError, TypeError) as error:
        raise ValueError("The last record of the page has no position") from error


OFFSET_PAGINATION = PaginationStrategy("page[offset]", _next_offset)
CURSOR_PAGINATION = PaginationStrategy("vidOffset", _next_cursor)
JSON_LOCATOR_PAGINATION = PaginationStrategy("queryLocator", _next_locator)
XML_LOCATOR_PAGINATION = PaginationStrategy("queryLocator", _next_locator, xml_envelope)

# Requests the records after the last one read, ordered by update time and id. Unlike an offset, this token
# doesn't shift when earlier records are updated or deleted during the scan.
KEYSET_PAGINATION = PaginationStrategy("page[after]", _next_keyset_token)


def make_keyset_pagination(time_field: str, key_field: str) -> PaginationStrategy:
    """Build a ``KEYSET_PAGINATION`` variant for flat records. A missing timestamp is left empty in the token."""

    def next_token(page: Envelope, page_no: int) -> str | None:
        if not _is_non_empty_list(page.get("data")):
            return None
        if (
            not isinstance(last_record := page["data"][-1], dict)
            or last_record.get(key_field) is None
        ):
            raise ValueError("The last record of the page has no position")
        return f"{last_record.get(time_field) or ''},{last_record[key_field]}"

    return PaginationStrategy(KEYSET_PAGINATION.token_parameter, next_token)


# Request parameters that identify a page within a paginated scan.
TOKEN_PARAMETERS = {
    strategy.token_parameter
    for strategy in (
        OFFSET_PAGINATION,
        CURSOR_PAGINATION,
        JSON_LOCATOR_PAGINATION,
        KEYSET_PAGINATION,
    )
}
