"""Line layouts of the raw sources, as Java regular expressions.

The layouts use ASCII character classes: white space is space, tab, LF, VT,
FF and CR; digits are 0-9.  Patterns start with ``(?d)`` so that only LF ends
a line for ``.``, and end with ``\\z`` so that they match the whole value.
"""

# ASCII white space of the line layouts: space, tab, LF, VT, FF, CR.
WS = r"[ \t\n\x0B\f\r]"
NWS = r"[^ \t\n\x0B\f\r]"

# Unicode white space as Python's str.isspace() defines it: the separators of
# the article and topic tokenizers.
UWS_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
UWS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
NUWS = UWS.replace("[", "[^", 1)

# ip<TAB><TAB><TAB>stamp<TAB>request<TAB>size<TAB>code<TAB>agent ...
USER_LOG = (
    rf"(?d)^({NWS}+)\t\t\t(\d{{8}}){NWS}*\t({NWS}+)\t(\d+)\t(\d{{3}})\t({NWS}+){WS}+.*\z"
)
# ip<TAB>browser<TAB>sex<TAB>age[anything]
VISITOR = rf"(?d)^({NWS}+)\t({NWS}+)\t({NWS}+)\t(\d+).*\z"
# ip<TAB>region, region being the rest of the line
IP_REGION = rf"(?d)^({NWS}+)\t({NWS}+.*)\z"
# ip<TAB>mask
SUBNET = rf"(?d)^({NWS}+)\t({NWS}+)\z"
# Combined access log format; only a prefix has to match.
ACCESS_LOG = (
    r'(?d)^([\d.]+)' + WS + rf'({NWS}*){WS}({NWS}*){WS}\[(.*?)\]{WS}"(.*?)"{WS}(\d+){WS}({NWS}*){WS}"(.*?)"{WS}"(.*?)"'
)
# Timestamp of the access log, offset removed.
ACCESS_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss"
# Stamp of the user log.
USER_STAMP_FORMAT = "yyyyMMddHHmmss"
