"""Write chat requests as JSON Lines, the input format of a model provider's batch API."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string

from itemflow.functions.prompts import Prompt

REQUEST_LINE_TEMPLATE = (
    '{"custom_id": "%s", "method": "POST", "url": "/v1/chat/completions", "body": %s}'
)


def write_requests(
    requests: DataFrame, prompt: Prompt, model: str, folder: str
) -> None:
    """Write one line per `file_seq` containing the messages and the response schema."""
    body = prompt.request(col("user_message"), model)
    requests.select(format_string(REQUEST_LINE_TEMPLATE, "file_seq", body)).write.text(
        folder
    )
