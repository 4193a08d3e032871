"""Slow, obvious pure-Python versions of the page, geocoder and load rules.

They use the standard library's HTML parser and ``json`` module, so they
share no code or patterns with the Spark operators they check.
"""

from __future__ import annotations

import json
import re
from html.parser import HTMLParser

CARD, ANCHOR, ADDRESS, PRICE = ("l-searchResult", "propertyCard-anchor",
                                "propertyCard-address", "propertyCard-priceValue")


class _Cards(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.cards = []
        self._in_price = None

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        classes = (a.get("class") or "").split()
        if CARD in classes:
            self.cards.append({"raw_id": None, "raw_price": None, "address": None,
                               "_id_seen": False, "_addr_seen": False, "_price_seen": False})
        if not self.cards:
            return
        card = self.cards[-1]
        if ANCHOR in classes and not card["_id_seen"]:
            card["_id_seen"] = True
            card["raw_id"] = a.get("id")
        if ADDRESS in classes and not card["_addr_seen"]:
            card["_addr_seen"] = True
            card["address"] = a.get("title")
        if PRICE in classes and not card["_price_seen"]:
            card["_price_seen"] = True
            self._in_price = card
            card["raw_price"] = ""

    def handle_data(self, data):
        if self._in_price is not None:
            self._in_price["raw_price"] += data

    def handle_endtag(self, tag):
        if self._in_price is not None:
            self._in_price["raw_price"] = self._in_price["raw_price"].strip()
            self._in_price = None


def cards_of(html):
    if html is None:
        return []
    p = _Cards()
    p.feed(html)
    p.close()
    return [{k: v for k, v in c.items() if not k.startswith("_")} for c in p.cards]


def parse_id(raw):
    if raw is None:
        return None
    rest = raw.replace("prop", "")
    return int(rest) if re.fullmatch(r"[0-9]{1,18}", rest) else None


def parse_price(raw):
    if raw is None:
        return None
    m = re.fullmatch(r"£([0-9]{1,3}(?:,[0-9]{3})+|[0-9]+) pcm", raw.strip())
    if not m:
        return None
    v = int(m.group(1).replace(",", ""))
    return v if v < 2**31 else None


def google(status, body):
    """(parses, n_results, postcode, lat, lng) of a Google-shaped response."""
    if body is None:
        return (False, -1, None, None, None)
    try:
        j = json.loads(body)
    except ValueError:
        return (False, -1, None, None, None)
    if not isinstance(j, dict):
        return (False, -1, None, None, None)
    results = j.get("results") or []
    if status >= 300 or not results:
        return (True, len(results), None, None, None)
    first = results[0] or {}
    postcode = None
    for comp in first.get("address_components") or []:
        types = comp.get("types") or []
        if types and types[0] is not None and "postal_code" in types[0]:
            postcode = comp.get("long_name")
            break
    loc = ((first.get("geometry") or {}).get("location") or {})
    lat, lng = loc.get("lat"), loc.get("lng")
    return (True, len(results), postcode, None if lat is None else float(lat),
            None if lng is None else float(lng))


def bing(status, body):
    """(parses, n_resources, postcode, lat, lng) of a Bing-shaped response."""
    if body is None:
        return (False, -1, None, None, None)
    try:
        j = json.loads(body)
    except ValueError:
        return (False, -1, None, None, None)
    if not isinstance(j, dict):
        return (False, -1, None, None, None)
    sets = j.get("resourceSets") or []
    resources = (sets[0] or {}).get("resources") or [] if sets else []
    if status >= 300 or not resources:
        return (True, len(resources), None, None, None)
    r = resources[0] or {}
    postcode = (r.get("address") or {}).get("postalCode")
    points = r.get("geocodePoints") or []
    coords = (points[0] or {}).get("coordinates") or [] if points else []
    lat = coords[0] if len(coords) > 0 else None
    lng = coords[1] if len(coords) > 1 else None
    return (True, len(resources), postcode, lat, lng)
