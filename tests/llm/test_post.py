import numpy as np

from fleetledger.llm.post import Letters, Post


def test_dispatch_to_million_destinations_emits_thousand_batches_without_data_loss():
    recipients = np.sort(np.random.default_rng(0).integers(10**6, size=500_000))
    batches = Post.between(10**6).dispatch(
        Letters.of(123_456, recipients, recipients.astype(np.uint32) + 1)
    )
    assert len(batches) == 1000 and set(batches["stop"].to_numpy() % 1000) == {123}
    messages = Letters.unbundled(batches.take(np.arange(1000)[::-1]), np.uint32)
    assert np.array_equal(
        np.repeat(messages.recipients, messages.sizes) + 1, messages.entries
    )
    assert np.array_equal(np.sort(messages.entries), recipients + 1) and set(
        messages.senders
    ) == {123_456}
    assert len(set(Letters.unbundled(batches[:1], np.uint32).recipients // 1000)) == 1
