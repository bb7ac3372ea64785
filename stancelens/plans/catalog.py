"""Registry of jobs that can be run by name."""

from stancelens.plans import (
    analysis,
    authors,
    enrichment,
    estimates,
    exploration,
    extracts,
    hashtags,
    intake,
    learning,
    networks,
    quality,
    timeline,
    updates,
    words,
)

JOBS = {
    job.__name__: job
    for job in (
        intake.ingest_files,
        intake.import_tweet_lines,
        intake.unpack_archives,
        intake.load_label_files,
        intake.load_archived_labels,
        intake.export_ids,
        intake.ids_left_to_fetch,
        enrichment.enrich_tweets,
        enrichment.continue_enrichment,
        analysis.full_analysis_run,
        analysis.refresh_analysis,
        exploration.count_by_language,
        exploration.sentiment_ranking,
        exploration.valid_label_counts,
        exploration.english_tweets,
        exploration.first_english_tweets,
        exploration.listed_tweets,
        exploration.count_keyword,
        exploration.describe_labels,
        exploration.caption_labels,
        exploration.spot_check_sample,
        exploration.language_sentiment_cube,
        extracts.preview_labels,
        extracts.labels_of_class,
        extracts.distinct_labels,
        extracts.original_messages,
        extracts.tweet_calendar,
        extracts.posting_days,
        extracts.hashtag_occurrences,
        extracts.word_occurrences,
        quality.collection_overview,
        quality.validate_inputs,
        quality.audit_label_join,
        quality.coverage_by_sentiment,
        quality.label_disagreements,
        quality.label_reliability,
        hashtags.hashtag_counts,
        hashtags.top_hashtags,
        hashtags.hashtag_cloud_weights,
        hashtags.tweets_without_empty_hashtags,
        hashtags.tweet_hashtag_lists,
        hashtags.trending_hashtags,
        hashtags.hashtag_profiles,
        hashtags.hashtag_pairs,
        hashtags.frequent_hashtag_sets,
        words.token_stages,
        words.cleaning_funnel,
        words.clean_corpus,
        words.word_counts,
        words.top_words,
        words.top_words_for_class,
        words.keyword_report,
        words.monthly_top_words,
        words.distinctive_words,
        words.top_word_pairs,
        words.top_mentions,
        words.top_link_hosts,
        timeline.daily_counts,
        timeline.daily_sentiment_series,
        timeline.monthly_counts,
        timeline.monthly_sentiment_series,
        timeline.monthly_sentiment_shares,
        timeline.daily_net_sentiment,
        timeline.volume_spikes,
        timeline.keyword_trend,
        authors.author_profiles,
        authors.author_opinion_changes,
        authors.author_sessions,
        authors.author_concentration,
        authors.retweet_cascades,
        authors.retweet_flows,
        authors.retweet_originals,
        updates.mark_listed_tweets,
        updates.upsert_fetched_tweets,
        updates.merge_label_changes,
        updates.label_history,
        updates.labels_as_of,
        updates.refresh_daily_counts,
        networks.retweet_influence,
        networks.opinion_propagation,
        networks.retweet_communities,
        networks.hashtag_components,
        estimates.approx_distinct_authors,
        estimates.approx_audience_overlap,
        estimates.approx_frequent_words,
        estimates.approx_length_quantiles,
        learning.sentiment_naive_bayes,
        learning.sentiment_cross_validation,
        learning.predict_missing_sentiment,
        learning.stance_word_weights,
        learning.message_clusters,
        learning.word_topics,
        learning.similar_words,
    )
}
