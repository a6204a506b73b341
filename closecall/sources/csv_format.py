"""CSV dialect for the exchange files: a header row, RFC 4180 quoting and no whitespace trimming."""

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
