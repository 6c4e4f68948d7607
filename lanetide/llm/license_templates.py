"""Default license phrase and notice templates for `scan_licenses`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lanetide.runtime import small_table

TEMPLATE_SCHEMA = "label string, kind string, text string, edit_percent int"
PHRASE, NOTICE = "phrase", "notice"
NOTICE_EDIT_PERCENT = 20

# Names of the most common licenses, keyed by label. These must match with no edits.
PHRASES = {
    "gpl": "GNU General Public License",
    "apache": "Apache License",
    "cc-by": "CC BY",
    "mit": "MIT License",
}

# GNU license titles and Creative Commons license elements, with the format strings for their notices.
_GNU_TITLES = {"gpl": "General", "lgpl": "Lesser General", "agpl": "Affero General"}
_GNU_NOTICE_TEMPLATE = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as "
    "published by the Free Software Foundation"
)
_CC_ELEMENTS = {
    "cc-by": "Attribution",
    "cc-by-sa": "Attribution-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
_CC_NOTICE_TEMPLATE = (
    "is licensed under a Creative Commons {} 4.0 International License"
)

# Additional license names, and the sentences from each standard header that grant or reserve rights.
NOTICES = (
    *(
        (label, _GNU_NOTICE_TEMPLATE.format(title))
        for label, title in _GNU_TITLES.items()
    ),
    *(
        (label, f"GNU {title} Public License")
        for label, title in _GNU_TITLES.items()
        if label not in PHRASES
    ),
    *(
        (label, _CC_NOTICE_TEMPLATE.format(elements))
        for label, elements in _CC_ELEMENTS.items()
    ),
    *((label, label) for label in _CC_ELEMENTS if label not in PHRASES),
    (
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
    ),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    ("mpl", "Mozilla Public License"),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    ("epl", "Eclipse Public License"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("cc0", "CC0 1.0"),
    ("cc0", "has waived all copyright and related or neighboring rights to this work"),
    ("reserved", "All rights reserved"),
)


def build_default_templates(spark: SparkSession) -> DataFrame:
    """Return `PHRASES` and `NOTICES` as a DataFrame with `TEMPLATE_SCHEMA`. Callers may append their own templates."""
    phrases = [(label, PHRASE, text, 0) for label, text in PHRASES.items()]
    notices = [(label, NOTICE, text, NOTICE_EDIT_PERCENT) for label, text in NOTICES]
    return small_table(spark, phrases + notices, TEMPLATE_SCHEMA)
