"""Pages that leave out the optional end tag of their head."""

import pytest

from tessera.llm.page_text import page_blocks


@pytest.mark.parametrize("page", [
    "<html><head><title>t</title><meta name=a><body><p>One.<p>Two.",
    "<head><title>t</title><noscript><img src=x></noscript><p>One.<p>Two.",
    "<head><script>x</script>\n One. <p>Two.",
    "<head><title>t</title></head><body><p>One.</p><p>Two.</p></body>",
])
def test_head_without_end_tag(page):
    assert [text for text, *_ in page_blocks(page)] == ["One.", "Two."]
