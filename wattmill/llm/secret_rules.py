"""Detection rules for credential components, written as Java regular expressions."""

from typing import NamedTuple

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
ANY_PROVIDER = "any"
MARKER_PATTERN = "[0-9:=_+/-]"


class CredentialRule(NamedTuple):
    """A rule that detects one component of a credential.

    Attributes:
        role: The component type: `IDENTIFIER`, `SECRET` or `ENDPOINT`.
        provider: Matches are paired only if they share a provider or either uses `ANY_PROVIDER`.
        weak: Whether the pattern is prone to false positives and requires a complementary match in the same scope.
        hint: Lowercase substring present in every match. Used as a prefilter to skip texts that lack it.
        check: Validation pattern that must occur within the match. Failing matches are dropped without a retry.
        marked: Whether every valid match contains a `MARKER_PATTERN` character, so plain prose can be skipped.
    """

    kind: str
    role: str
    provider: str
    weak: bool
    hint: str
    pattern: str
    check: str = ""
    marked: bool = True


_ASSIGNMENT = r"""["']?\x20*+[:=]\x20*+["']?"""
_VALUE = r"[A-Za-z0-9+/_.=-]"
_HOST = r"[A-Za-z0-9][A-Za-z0-9.-]{0,252}"
_HOST_START = r"(?<![A-Za-z0-9.-])"
_DATABASE_SCHEME = r"(?:postgres(?:ql)?|mysql|mariadb|mongodb(?:\+srv)?|rediss?|amqps?|sqlserver|s?ftp|ldaps?|smtps?|ssh)"
_MIXED_CHAR_CLASSES = r"^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9+/])"

# Always reported, regardless of the surrounding context.
BASE_RULES = (
    CredentialRule(
        "assign",
        SECRET,
        ANY_PROVIDER,
        False,
        "",
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT}{_VALUE}+",
        check=rf"^[A-Za-z_]+{_ASSIGNMENT}{_VALUE}{{8}}",
    ),
    CredentialRule(
        "access", IDENTIFIER, "aws", False, "akia", r"AKIA[A-Z0-9]{12,}", marked=False
    ),
    CredentialRule(
        "hex", SECRET, ANY_PROVIDER, False, "", r"[0-9a-f]{32,}", marked=False
    ),
)

# High-confidence rules for distinctive token formats documented by their issuers.
_STRONG_RULES = (
    CredentialRule(
        "github_token",
        SECRET,
        "github",
        False,
        "_",
        r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{60,})",
    ),
    CredentialRule(
        "gitlab_token", SECRET, "gitlab", False, "glpat-", r"\bglpat-[\w-]{20,}"
    ),
    CredentialRule(
        "slack_token", SECRET, "slack", False, "xox", r"\bxox[abprs]-[A-Za-z0-9-]{20,}"
    ),
    CredentialRule(
        "stripe_key",
        SECRET,
        "stripe",
        False,
        "k_live_",
        r"\b[rs]k_live_[A-Za-z0-9]{20,}",
    ),
    CredentialRule(
        "google_api_key",
        SECRET,
        "google",
        False,
        "aiza",
        r"\bAIza[\w-]{35}(?![\w-])",
        marked=False,
    ),
    CredentialRule(
        "web_token",
        SECRET,
        ANY_PROVIDER,
        False,
        ".eyj",
        r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}",
        marked=False,
    ),
    CredentialRule(
        "url_password",
        SECRET,
        ANY_PROVIDER,
        False,
        "://",
        r"(?<=://)[^\s:/@]++:[^\s/@]++(?=@)",
    ),
    CredentialRule(
        "private_key",
        SECRET,
        ANY_PROVIDER,
        False,
        "private key-----",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s\\]++-----END [A-Z ]{0,20}PRIVATE KEY-----",
    ),
)

_WEAK_RULES = (
    CredentialRule(
        "aws_session_id",
        IDENTIFIER,
        "aws",
        True,
        "asia",
        r"\bASIA[A-Z0-9]{16}\b",
        marked=False,
    ),
    CredentialRule(
        "twilio_sid",
        IDENTIFIER,
        "twilio",
        True,
        "ac",
        r"AC(?<!\wAC)[0-9a-f]{32}\b",
        check="[0-9]",
    ),
    CredentialRule(
        "azure_account",
        IDENTIFIER,
        "azure",
        True,
        "accountname",
        r"(?i)\bAccountName=[a-z0-9]{3,24}",
    ),
    CredentialRule(
        "client_id",
        IDENTIFIER,
        ANY_PROVIDER,
        True,
        "id",
        rf"(?i)(?:client|app|tenant|key)[_-]?id{_ASSIGNMENT}[\w.-]{{6,}}",
    ),
    CredentialRule(
        "user_name",
        IDENTIFIER,
        ANY_PROVIDER,
        True,
        "user",
        rf"(?i)user(?:[_ ]?(?:name|id))?{_ASSIGNMENT}[\w.@-]{{2,}}",
    ),
    CredentialRule(
        "login",
        IDENTIFIER,
        ANY_PROVIDER,
        True,
        "login",
        rf"(?i)\blogin{_ASSIGNMENT}[\w.@-]{{2,}}",
    ),
    CredentialRule(
        "aws_secret",
        SECRET,
        "aws",
        True,
        "",
        r"[A-Za-z0-9+/]{40,}+=*",
        check=rf"{_MIXED_CHAR_CLASSES}[^=]{{40}}$",
    ),
    CredentialRule(
        "azure_key",
        SECRET,
        "azure",
        True,
        "==",
        r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{86}==",
    ),
    CredentialRule(
        "opaque_key",
        SECRET,
        ANY_PROVIDER,
        True,
        "key",
        rf"(?i)key{_ASSIGNMENT}[\w+/~.=-]{{16,}}",
        check="[0-9]",
    ),
    CredentialRule(
        "bearer_token",
        SECRET,
        ANY_PROVIDER,
        True,
        "bearer ",
        r"(?i)\bbearer [\w+/~.=-]{16,}",
        check="[0-9]",
    ),
    CredentialRule(
        "loose_password",
        SECRET,
        ANY_PROVIDER,
        True,
        "pass",
        rf"""(?i)pass(?:word|wd|phrase)?{_ASSIGNMENT}[^\s"';,]{{4,}}""",
    ),
    CredentialRule(
        "short_password",
        SECRET,
        ANY_PROVIDER,
        True,
        "pw",
        rf"""(?i)\bpwd?{_ASSIGNMENT}[^\s"';,]{{4,}}""",
    ),
    CredentialRule(
        "aws_endpoint",
        ENDPOINT,
        "aws",
        True,
        ".amazonaws.com",
        rf"{_HOST_START}{_HOST}\.amazonaws\.com",
        marked=False,
    ),
    CredentialRule(
        "azure_endpoint",
        ENDPOINT,
        "azure",
        True,
        ".windows.net",
        rf"{_HOST_START}{_HOST}\.windows\.net",
        marked=False,
    ),
    CredentialRule(
        "service_url",
        ENDPOINT,
        ANY_PROVIDER,
        True,
        "://",
        rf"\b{_DATABASE_SCHEME}://{_HOST}(?::[0-9]{{1,5}})?",
    ),
    CredentialRule(
        "api_url",
        ENDPOINT,
        ANY_PROVIDER,
        True,
        "://",
        rf"\bhttps?://(?:api|auth|login|oauth2?|sso)[.-]{_HOST}",
    ),
    CredentialRule(
        "host",
        ENDPOINT,
        ANY_PROVIDER,
        True,
        "host",
        rf"(?i)host(?:name)?{_ASSIGNMENT}{_HOST}(?::[0-9]{{1,5}})?",
    ),
    CredentialRule(
        "server",
        ENDPOINT,
        ANY_PROVIDER,
        True,
        "server",
        rf"(?i)server{_ASSIGNMENT}{_HOST}(?:[:,][0-9]{{1,5}})?",
    ),
)

CREDENTIAL_RULES = (*BASE_RULES, *_STRONG_RULES, *_WEAK_RULES)
