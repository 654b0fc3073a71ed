"""Text corpus preparation for language-model training: deduplication, filtering, redaction and tokenization."""

from tabwright.functions import sql
from tabwright.operators.tasks import register_module_by_value

register_module_by_value(__name__)
register_module_by_value(sql.__name__)
