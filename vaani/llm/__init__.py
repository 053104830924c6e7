"""Jobs that prepare text, web pages and chats as language-model training data."""
